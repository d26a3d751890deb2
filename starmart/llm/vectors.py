"""Shared utilities for the two vector searches: vector validation, top-k tracking and final ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import flatten_lists, list_lengths, positions_in_runs

# Estimates and bounds come from matrix products. They are widened by this fraction of the product of the two norms,
# which far exceeds any floating-point error, so that ties are never pruned.
ROUNDING_TOLERANCE = 1e-9
# Maximum number of queries and candidates per matrix product.
TILE_QUERIES, TILE_CANDIDATES = 1024, 1024
_RESCORED_COMPONENTS = 1 << 20
# Smaller blocks don't justify the cost of replicating the queries to them.
MIN_BLOCK_ROWS = 256


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, component_type: str
) -> DataFrame:
    """Return the `id`, `vector` and `norm` of each valid vector.

    Drops rows with a null id or vector, a null or non-finite component, or a norm that overflows. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{component_type}>"),
    )
    with_norm_df = typed_df.toDF("id", "vector").withColumn("norm", _norm("vector"))
    norm_limit = F.lit(float("inf") if component_type == "double" else 2.0**31)
    valid_df = with_norm_df.where(
        F.col("id").isNotNull() & (F.col("norm") < norm_limit)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min(F.struct("vector", "norm")).alias("least"))
        .select("id", "least.*")
    )


def _norm(vector_col: str) -> Column:
    return F.sqrt(
        F.aggregate(
            F.col(vector_col).cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )


def rows_per_block(spark: SparkSession, row_count: int, max_rows: int) -> int:
    """Return a block size, capped at `max_rows`, that spreads the rows across the shuffle partitions."""
    rows_per_partition = row_count // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(1, min(max_rows, max(rows_per_partition, MIN_BLOCK_ROWS)))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to the candidates' `dimensions`."""
    lengths = list_lengths(vectors)
    components = flatten_lists(vectors)
    if np.all(lengths == dimensions):
        return components.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), dimensions), components.dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = components[
        positions_in_runs(lengths) < dimensions
    ]
    return matrix


class TopKMatches:
    """Track the running top `k` candidates per query by inner product, breaking ties by the smaller id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | None = None,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.norms = np.linalg.norm(queries, axis=1)
        # Minimum score a candidate needs to enter each query's top k.
        self.floors = (
            np.full(len(queries), -np.inf) if floors is None else floors.astype(float)
        )
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.zeros((len(queries), k), queries.dtype)
        self._filled = np.zeros((len(queries), k), bool)

    def compare(
        self, rows: np.ndarray, ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Score the queries at `rows` against all given candidates, one tile at a time."""
        for start in range(0, len(ids), TILE_CANDIDATES):
            tile = slice(start, start + TILE_CANDIDATES)
            max_norm = np.linalg.norm(candidates[tile], axis=1).max()
            for tile_rows in split_into_tiles(rows):
                estimates = self.queries[tile_rows].astype(float) @ candidates[tile].T
                floors = self.floors[tile_rows]
                if estimates.shape[1] > self.k and np.isinf(floors).any():
                    # Use the (k + 1)th highest estimate, since the top k may include a self-match.
                    floors = np.maximum(
                        floors,
                        np.partition(estimates, -self.k - 1, axis=1)[:, -self.k - 1],
                    )
                pair_mask = (
                    estimates
                    >= (floors - ROUNDING_TOLERANCE * max_norm * self.norms[tile_rows])[
                        :, None
                    ]
                )
                self.admit(tile_rows, ids[tile], candidates[tile], pair_mask)

    def admit(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
        pair_mask: np.ndarray,
    ) -> None:
        """Compute exact scores for the query-candidate pairs selected by `pair_mask` and update the top k."""
        pairs = np.argwhere(pair_mask)
        step = max(1, _RESCORED_COMPONENTS // max(1, candidates.shape[1]))
        for start in range(0, len(pairs), step):
            query_idx = rows[pairs[start : start + step, 0]]
            candidate_idx = pairs[start : start + step, 1]
            scores = (self.queries[query_idx] * candidates[candidate_idx]).sum(axis=1)
            is_eligible = (scores >= self.floors[query_idx]) & (
                ids[candidate_idx] != self.query_ids[query_idx]
            )
            self._merge(
                query_idx[is_eligible],
                ids[candidate_idx[is_eligible]],
                scores[is_eligible],
            )

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        prior, rank = np.nonzero(self._filled[affected_rows])
        prior = affected_rows[prior]
        rows = np.concatenate([prior, rows])
        ids = np.concatenate([self._ids[prior, rank], ids])
        scores = np.concatenate([self._scores[prior, rank], scores])
        rank = positions_in_runs(np.unique(rows, return_counts=True)[1])
        top_idx = np.lexsort((ids, -scores, rows))[rank < self.k]
        rank = rank[rank < self.k]
        self._ids[rows[top_idx], rank], self._scores[rows[top_idx], rank] = (
            ids[top_idx],
            scores[top_idx],
        )
        self._filled[rows[top_idx], rank] = True
        full_rows = affected_rows[self._filled[affected_rows, -1]]
        self.floors[full_rows] = self._scores[full_rows, -1]

    def to_table(self) -> pa.Table:
        query_ids = np.repeat(self.query_ids, self._filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[self._filled],
                "score": self._scores[self._filled],
            }
        )


def split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + TILE_QUERIES]
        for start in range(0, len(rows), TILE_QUERIES)
    ]


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query across all blocks. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(F.col("rank") <= k)
