import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import exact_search, queries
from starmart.llm.cross_checks import EXACT_TOP_K_SEARCH_SQL
from starmart.llm.exact_search import exact_top_k
from starmart.llm.tree_search import (
    approximate_top_k,
    build_index,
    calibrate,
    search,
    prepare_search_vectors,
)
from tests.llm.corpus import (
    to_multiset,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
EDGE_CASE_VECTORS = [
    *(
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 2.0]),
        (4, [-1.0]),
        (4, [5.0]),
        (20, [0.0, 0.0]),
    ),
    *(
        (None, [9.0, 9.0]),
        (40, None),
        (5, [9.0, None]),
        (6, [math.nan, 9.0]),
        (7, [math.inf, 9.0]),
    ),
]


def brute_force_knn(rows, k):
    ids, vectors = (np.array(column) for column in zip(*rows))
    matches = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        top_indices = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][
            :k
        ]
        matches += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_indices, 1)
        ]
    return sorted(matches)


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(num_vectors, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 12))[
        rng.integers(40, size=num_vectors)
    ] + rng.normal(0, 0.3, (num_vectors, 12))
    vectors *= rng.lognormal(0, spread_of_lengths, (num_vectors, 1))
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


def test_exact_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    expected = Counter(connection.sql(EXACT_TOP_K_SEARCH_SQL).fetchall())
    assert to_multiset(queries.exact_top_k_search(spark, small_dir)) == expected


def test_exact_search_prunes_low_norm_blocks_without_losing_matches(spark, monkeypatch):
    probe_dfs = []
    original_later_visits = exact_search._later_visits

    def spy_later_visits(*args):
        probe_dfs.append(original_later_visits(*args))
        return probe_dfs[-1]

    monkeypatch.setattr(exact_search, "_later_visits", spy_later_visits)
    rows = generate_clustered_vectors(3000, spread_of_lengths=1)
    vectors = create_df(spark, rows, VECTOR_SCHEMA)
    matches_df = exact_top_k(
        vectors.where("vec_id % 20 = 0"), vectors, 20, block_components=12 * 50
    )
    assert sorted(matches_df.collect()) == brute_force_knn(rows, 20)
    assert 0 < probe_dfs[0].count() < 0.7 * 150 * 59


def test_exact_search_handles_edge_cases(spark, tmp_path):
    rows = [*EDGE_CASE_VECTORS, (8, [1e30, 0.0]), (9, [-0.001, 0.0])]
    with_conflicting_columns(
        create_df(spark, rows, VECTOR_SCHEMA), "id", "rank"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(queries.exact_top_k_search(spark, tmp_path).collect()) == [
        *(
            (0, 1, 2, 8192),
            (0, 2, 3, 8192),
            (0, 3, 20, 0),
            (0, 4, 9, -64),
            (0, 5, 4, -4096),
        ),
        *((20, rank, vec_id, 0) for rank, vec_id in enumerate([0, 2, 3, 4, 9], 1)),
    ]


def test_approximate_query_meets_target_recall_with_exact_scores(spark, small_dir):
    rows = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    matches = queries.approximate_neighbours(spark, small_dir).collect()
    expected = brute_force_knn(rows, 20)
    vectors = dict(rows)
    assert sorted(row[:2] for row in matches) == [row[:2] for row in expected]
    assert [row.score for row in matches] == pytest.approx(
        [np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in matches],
        abs=1e-14,
    )
    assert (
        recall(matches, expected) == pytest.approx(matches[0].measured_recall)
        and matches[0].measured_recall >= 0.95
    )


def test_clustered_vectors_need_few_probes_despite_leaf_skew(spark):
    rows = generate_clustered_vectors(6000, spread_of_lengths=0.3)
    vectors = prepare_search_vectors(create_df(spark, rows, VECTOR_SCHEMA))
    query_vectors = vectors.where("id % 20 = 0")
    index = build_index(vectors, sample_components=12 * 3000, branching=8)
    calibration = calibrate(index, query_vectors, 20, 0.95, trials=100)
    assert index.sizes.sum() == 6000 and index.sizes.max() >= 2000
    assert calibration.visits < np.count_nonzero(index.sizes) / 4
    matches = search(
        index, query_vectors, 20, calibration.visits, block_components=12 * 90
    ).collect()
    assert (
        len(set(matches)) == 300 * 20
        and recall(matches, brute_force_knn(rows, 20)) >= 0.9
    )


def test_approximate_search_handles_edge_cases(spark):
    vectors = with_conflicting_columns(
        create_df(spark, EDGE_CASE_VECTORS, VECTOR_SCHEMA), "id", "leaf", "score"
    )
    matches_df = approximate_top_k(vectors.where("vec_id % 20 = 0"), vectors, 20).drop(
        "measured_recall"
    )
    assert sorted(matches_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize(
    "query", [queries.exact_top_k_search, queries.approximate_neighbours]
)
def test_empty_input(spark, tmp_path, query):
    pq.write_table(VECTOR_SCHEMA.empty_table(), tmp_path / "embeddings.parquet")
    assert query(spark, tmp_path).collect() == []


@pytest.mark.parametrize("top_k", [exact_top_k, approximate_top_k])
def test_empty_candidate_set_returns_no_matches(spark, top_k):
    assert (
        top_k(
            create_df(spark, [(0, [1.0, 2.0])], VECTOR_SCHEMA),
            create_df(spark, [], VECTOR_SCHEMA),
            3,
        ).collect()
        == []
    )
