"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. A query traverses the tree best-bin-first
and is scored only against the leaves it probes. The probe count is calibrated: a brute-force search over all rows
gives the ground truth for a sample of queries, and the count grows until the target recall is reached.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    flatten_lists,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
)
from starmart.llm.kmeans_tree import KMeansTree
from starmart.llm.vectors import (
    TopKMatches,
    as_matrix,
    rank_top_k,
    rows_per_block,
    split_into_tiles,
    select_valid_vectors,
)
from starmart.operators.joins import spread_join
from starmart.sources.scratch import materialize

# The tree has LEAVES_PER_ROOT * sqrt(row count) leaves, capped to allow LEAST_SAMPLE_PER_LEAF sample rows per leaf.
LEAVES_PER_ROOT, LEAST_SAMPLE_PER_LEAF = 4, 8
PROBE_GROWTH_FACTOR = 1.1
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the materialized `id`, `vector` and `leaf` of each valid row, and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


def approximate_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    block_components: int = 1 << 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id`, exact `score` and `measured_recall`.

    Ties are broken by smaller id, a query never matches its own id, and it gets `k` matches whenever there are enough
    candidates. Rows with a null id, a null or zero vector, or a null or non-finite component are excluded. Rows are
    deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    queries, candidates = (
        prepare_search_vectors(df, vec_id, vector) for df in (queries, candidates)
    )
    index = build_index(candidates)
    calibration = calibrate(index, queries, k, recall)
    matches = search(index, queries, k, calibration.visits, block_components)
    return matches.withColumn("measured_recall", F.lit(calibration.recall))


def prepare_search_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Materialize the `id` and `vector` of rows with a valid, non-zero vector, for use as queries or candidates."""
    valid_df = select_valid_vectors(df, vec_id, vector, "double")
    return materialize(
        valid_df.where(F.exists("vector", lambda component: component != 0)).drop(
            "norm"
        )
    )


def build_index(
    candidates: DataFrame,
    *,
    sample_components: int = 1 << 22,
    branching: int = 32,
    seed: int = 0,
) -> TreeIndex:
    """Fit a tree on a sample of at most `sample_components` vector components, and assign every row to a leaf.

    `candidates` must come from `prepare_search_vectors`.
    """
    row_count, dimensions = candidates.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if row_count:
        sample = as_matrix(
            _sample_by_id_hash(
                candidates, max(1, sample_components // dimensions), row_count
            )["vector"],
            dimensions,
        )
    else:
        sample = np.zeros((1, 1))
    num_leaves = min(
        LEAVES_PER_ROOT * math.isqrt(row_count), len(sample) // LEAST_SAMPLE_PER_LEAF
    )
    tree = KMeansTree.fit(sample, max(1, num_leaves), branching, seed)

    @F.arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(as_matrix(vectors, tree.dimensions)))

    indexed_df = materialize(candidates.withColumn("leaf", assign_leaf("vector")))
    leaf_counts = indexed_df.groupBy("leaf").count().toArrow()
    sizes = np.bincount(
        leaf_counts["leaf"].to_numpy(),
        leaf_counts["count"].to_numpy(),
        len(tree.centres),
    )
    return TreeIndex(tree, indexed_df, sizes.astype(np.int64))


def _sample_by_id_hash(df: DataFrame, max_rows: int, row_count: int) -> pa.Table:
    """Deterministically sample at most `max_rows` of the `row_count` rows by id hash."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(max(row_count, 1)))
    return (
        df.where(bucket < 2 * max_rows).orderBy(bucket, "id").limit(max_rows).toArrow()
    )


def calibrate(
    index: TreeIndex, queries: DataFrame, k: int, recall: float, *, trials: int = 256
) -> Calibration:
    """Increase the probe count until a sample of at most `trials` queries reaches the target `recall` at `k`.

    `queries` must come from `prepare_search_vectors`.
    """
    tree = index.tree
    sizes = index.sizes
    sample = _sample_by_id_hash(queries, trials, queries.count())
    query_ids = sample["id"].to_numpy()
    vectors = as_matrix(sample["vector"], tree.dimensions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKMatches(query_ids, vectors, k)
        for batch in batches:
            top_k.compare(
                np.arange(len(vectors)),
                batch["id"].to_numpy(),
                as_matrix(batch["vector"], vectors.shape[1]),
            )
        yield from top_k.to_table().to_batches()

    ground_truth = F.broadcast(
        rank_top_k(index.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), k)
    )
    ground_truth = (
        index.rows.join(ground_truth, F.col("id") == F.col("vec_id"))
        .select("query_id", "leaf")
        .toArrow()
    )
    if not len(ground_truth):
        return Calibration(1, 1.0)
    match_query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    required_probes = []
    for query_id, query in zip(query_ids, vectors):
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(_non_empty_leaves(tree, sizes, query), 1)
        }
        required_probes += [
            leaf_ranks[leaf] for leaf in leaves[match_query_ids == query_id]
        ]
    num_probes = 1
    while (
        measured_recall := float(np.mean(np.less_equal(required_probes, num_probes)))
    ) < min(recall, 1):
        num_probes = math.ceil(num_probes * PROBE_GROWTH_FACTOR)
    return Calibration(num_probes, measured_recall)


def _non_empty_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins_first(query) if sizes[leaf])


def _select_probe_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, num_probes: int, k: int
) -> list[int]:
    """Return the first `num_probes` leaves, adding more until they hold `k` rows plus a possible self-match."""
    leaves = _non_empty_leaves(tree, sizes, query)
    probe_leaves = list(itertools.islice(leaves, num_probes))
    while sizes[probe_leaves].sum() <= k and (leaf := next(leaves, None)) is not None:
        probe_leaves.append(leaf)
    return probe_leaves


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return each query's top `k` matches from its first `num_probes` leaves in best-bin-first order.

    `queries` must come from `prepare_search_vectors`. Adjacent leaves are grouped into shards, and a query is sent
    once to each shard it probes. If a shard's candidates or queries exceed a block of `block_components` vector
    components, that side is hash-partitioned, so a task holds one block of each however skewed the leaves are.
    """
    tree, sizes = index.tree, index.sizes
    block_rows = max(1, block_components // tree.dimensions)
    leaf_to_shard = lengths_to_offsets(sizes)[:-1] // rows_per_block(
        queries.sparkSession, int(sizes.sum()), block_rows // 2
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.take(rows)
            for batch in batches
            for rows in split_into_tiles(np.arange(len(batch)))
        ):
            vectors = as_matrix(tile["vector"], tree.dimensions)
            probe_leaves = [
                _select_probe_leaves(tree, sizes, query, num_probes, k)
                for query in vectors
            ]
            yield _route_queries_to_shards(tile, probe_leaves, leaf_to_shard)

    @F.arrow_udf("long")
    def assign_shard(leaves: pa.Array) -> pa.Array:
        return pa.array(leaf_to_shard[leaves.to_numpy()])

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_shard(
            query_block, candidate_block.sort_by("leaf"), k, tree.dimensions
        ).to_table()

    routed_queries = materialize(
        queries.mapInArrow(
            route_queries,
            "id long, vector array<double>, shard long, leaves array<int>",
        )
    )
    candidates = index.rows.withColumn("shard", assign_shard("leaf"))
    block_counts = _count_blocks_per_shard(
        routed_queries, "visitor_parts", block_rows
    ).join(_count_blocks_per_shard(candidates, "member_parts", block_rows), "shard")
    block_counts = materialize(block_counts)
    group_keys = ["shard", "visitor_part", "member_part"]
    grouped_queries = _assign_block_pairs(
        routed_queries, block_counts, "visitor_part", "member_part"
    ).groupBy(*group_keys)
    cogrouped = grouped_queries.cogroup(
        _assign_block_pairs(
            candidates, block_counts, "member_part", "visitor_part"
        ).groupBy(*group_keys)
    )
    return rank_top_k(cogrouped.applyInArrow(search_block_pair, _MATCH_SCHEMA), k)


def _route_queries_to_shards(
    queries: pa.RecordBatch, probe_leaves: list[list[int]], leaf_to_shard: np.ndarray
) -> pa.RecordBatch:
    leaves = np.concatenate(
        [sorted(query_leaves) for query_leaves in probe_leaves]
    ).astype(np.int32)
    rows = np.repeat(np.arange(len(probe_leaves)), list(map(len, probe_leaves)))
    query_shard_keys, lengths = np.unique(
        rows << 32 | leaf_to_shard[leaves], return_counts=True
    )
    routed_queries = queries.take(query_shard_keys >> 32).append_column(
        "shard", pa.array(query_shard_keys & (2**32 - 1))
    )
    return routed_queries.append_column("leaves", to_list_array(leaves, lengths))


def _count_blocks_per_shard(
    df: DataFrame, output_col: str, block_rows: int
) -> DataFrame:
    return df.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias(output_col))


def _assign_block_pairs(
    df: DataFrame, block_counts: DataFrame, block_col: str, other_block_col: str
) -> DataFrame:
    block_id = F.pmod(F.xxhash64("id"), F.col(f"{block_col}s")).alias(block_col)
    other_block_id = F.expr(
        f"explode(sequence(0, {other_block_col}s - 1)) AS {other_block_col}"
    )
    return spread_join(df, block_counts, "shard").select(
        *df.columns, block_id, other_block_id
    )


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> TopKMatches:
    top_k = TopKMatches(
        queries["id"].to_numpy(), as_matrix(queries["vector"], dimensions), k
    )
    probe_leaves = flatten_lists(queries["leaves"])
    order = np.argsort(probe_leaves, kind="stable")
    probe_leaves = probe_leaves[order]
    query_indices = np.repeat(np.arange(len(queries)), list_lengths(queries["leaves"]))[
        order
    ]
    ids = candidates["id"].to_numpy()
    vectors = as_matrix(candidates["vector"], dimensions)
    for leaf, start, size in zip(
        *np.unique(candidates["leaf"].to_numpy(), return_index=True, return_counts=True)
    ):
        query_start, query_end = np.searchsorted(probe_leaves, [leaf, leaf + 1])
        top_k.compare(
            query_indices[query_start:query_end],
            ids[start : start + size],
            vectors[start : start + size],
        )
    return top_k
