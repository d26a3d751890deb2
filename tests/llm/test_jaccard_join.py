import itertools
import random
from collections import Counter

import pytest

from starmart.llm import jaccard_join, queries, shingles
from starmart.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(docs, width=5, percent=80):
    shingle_sets = {}
    for doc_id, text in docs:
        words = tuple((text or "").encode().lower().split())
        shingle_sets[doc_id] = {
            words[start : start + width]
            for start in range(max(len(words) - width, 0) + 1)
        } - {()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        passes_size_filter = left_set and 100 * min(
            len(left_set), len(right_set)
        ) >= percent * max(len(left_set), len(right_set))
        if passes_size_filter and 100 * (
            overlap := len(left_set & right_set)
        ) >= percent * (len(left_set) + len(right_set) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_components(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.ngram_jaccard_join(spark, small_dir)) == expected


@pytest.mark.parametrize("width, percent, vocabulary", [(5, 80, 500), (1, 70, 24)])
def test_transitive_near_duplicates_match_brute_force(
    spark, monkeypatch, width, percent, vocabulary
):
    """Texts diverge through chains of small edits, so many similar pairs involve no group representative."""
    monkeypatch.setattr(shingles, "MAX_FRAGMENT_BYTES", 2000)
    monkeypatch.setattr(jaccard_join, "BLOCK_LINKS", 150)
    rng = random.Random(width)
    texts = [rng.choices(range(vocabulary), k=12 * width) for _ in range(6)]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2) if width > 1 else 4):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = rng.choices(
                range(vocabulary), k=rng.randint(0, 1)
            )
        texts.append(words)
    docs = [
        (doc_id, " ".join(map(str, words)))
        for doc_id, words in zip(rng.sample(range(999), 300), texts)
    ]
    expected = brute_force_components(docs, width, percent)
    assert 6 < len({component for *_, component in expected}) < 250
    assert (
        to_multiset(
            near_duplicate_groups(create_df(spark, docs), width=width, percent=percent),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_similar_pairs_covers_distinct_sets_and_links_duplicates_only_to_first_occurrence(
    spark,
):
    rng = random.Random(7)
    shingle_sets = [frozenset(rng.choices("abcdefghijkl", k=9)) for _ in range(200)]
    expected = Counter(
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left_id == shingle_sets.index(left_set)
        and shingle_sets.index(right_set) in (left_id, right_id)
        if 4 * len(left_set & right_set) >= 3 * len(left_set | right_set)
    )
    docs = create_df(
        spark, [*enumerate(map(" ".join, shingle_sets)), (200, None), (201, None)]
    )
    assert to_multiset(similar_pairs(docs, width=1, percent=75)) == expected


def test_threshold_boundary_and_edge_cases(spark):
    words = generate_text(1, 14).split()
    long_text = generate_text(2, 150_000)
    rows = [
        *(
            (1, " ".join(words[:9])),
            (2, "\t\r\n".join(words[:8]).upper() + " "),
            (3, " ".join(words[:7])),
        ),
        *((4, "Two words"), (5, " two\x0bWORDS"), (6, "É"), (7, "é")),
        *((8, None), (9, ""), (10, " \n"), (11, " \n")),
        *(
            (12, long_text),
            (13, f"{long_text} end"),
            (13, f"{long_text} end"),
            (13, "another text"),
        ),
        *((None, long_text), (None, "alone")),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "component_id", "leads")
    assert to_multiset(near_duplicate_groups(docs), *RESULT_COLUMNS) == Counter(
        [
            *(
                (1, 5, 1),
                (2, 4, 1),
                (3, 3, 3),
                (4, 1, 4),
                (5, 1, 4),
                (6, 1, 6),
                (7, 1, 7),
            ),
            *((doc_id, 0, doc_id) for doc_id in (8, 9, 10, 11)),
            *((12, 149_996, 12), (13, 149_997, 12), (13, 149_997, 12), (13, 1, 13)),
            *((None, 149_996, 12), (None, 1, None)),
        ]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(3, 60)
    rows = [
        (4, text),
        (4, text),
        (7, f"{text} more"),
        (None, text),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "leads")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(4, text), (7, "other"), (8, None), (9, None)]
    )


@pytest.fixture
def counted_pairs(monkeypatch):
    """Record the number of candidate pairs verified by each call to `_similar`."""
    pair_counts = []
    original_similar = jaccard_join._similar

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_similar", spy_similar)
    return pair_counts


def generate_near_duplicates(num_words, num_docs):
    words = generate_text(4, num_words).split()
    return [
        " ".join([*words[: n % num_words], f"edit{n}", *words[n % num_words + 1 :]])
        for n in range(num_docs)
    ]


def test_large_group_just_below_threshold_avoids_pair_explosion(spark, counted_pairs):
    docs = [
        (n, text)
        for n, text in enumerate(generate_near_duplicates(66, 1000))
        if 5 <= n % 66 < 60
    ]
    assert to_multiset(
        near_duplicate_groups(create_df(spark, docs)), *RESULT_COLUMNS
    ) == brute_force_components(docs)
    assert sum(counted_pairs) < len(docs)


def test_large_near_duplicate_group_avoids_pair_explosion(spark, counted_pairs):
    near_duplicates = generate_near_duplicates(150, 1500)
    shared_passage = generate_text(5, 60)
    non_duplicates = [
        f"{generate_text(100 + n, 10)} {shared_passage}" for n in range(1500)
    ]
    group_sizes = to_multiset(
        near_duplicate_groups(
            create_df(spark, enumerate(near_duplicates + non_duplicates))
        ),
        "component_id",
    )
    assert group_sizes[0,] == 1500 and len(group_sizes) == 1501
    assert sum(counted_pairs) < 3 * len(near_duplicates)


def test_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
