"""Exact top-k inner product search over vectors sorted by norm (Teflioudi et al., 2015; Li et al., 2017).

Candidates are split into blocks by descending norm. A query is pruned once the product of the two norms drops below
its k-th best score, so it is never shuffled to later blocks. Within a block, vectors are rotated onto the candidates'
singular vectors: the partial sum over the leading dimensions, plus the Cauchy-Schwarz bound on the rest, prunes most
pairs. Only the remaining pairs are scored, using the original components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.llm.vectors import (
    ROUNDING_TOLERANCE,
    TILE_CANDIDATES,
    TopKMatches,
    as_matrix,
    rank_top_k,
    rows_per_block,
    split_into_tiles,
    select_valid_vectors,
)
from starmart.operators.keys import assign_surrogate_keys
from starmart.sources.scratch import materialize

# The leading singular vectors capture this fraction of the candidates' energy (sum of squared norms).
LEADING_ENERGY_RATIO = 0.8


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_components: int = 1 << 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` matches by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Each task loads one block of candidates and one of queries, each limited to about `block_components` values.
    Scores are exact integers if both inputs have integer components, and doubles otherwise.

    Ties go to the smaller id, a query never matches its own id, and all candidates are returned if there are fewer
    than `k`. Rows with a null id, a null vector, or a null or non-finite component are excluded, as are integer
    vectors with a norm of 2**31 or more, whose scores could overflow. Rows are deduplicated by id, keeping the
    minimum vector. Vectors with fewer dimensions are zero-padded. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    score_type = "long" if is_integral else "double"
    queries = materialize(select_valid_vectors(queries, vec_id, vector, score_type))
    candidates = materialize(
        select_valid_vectors(candidates, vec_id, vector, score_type)
    )
    count, dimensions = candidates.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    block_rows = max(
        k + 1,
        rows_per_block(candidates.sparkSession, count, block_components // dimensions),
    )
    ranked_by_norm = assign_surrogate_keys(
        candidates, "place", [F.desc("norm"), "id"], after=-1
    )
    blocks = ranked_by_norm.withColumn("block", F.expr(f"place DIV {block_rows}"))
    search = _BlockSearch(
        k, *_compute_singular_vectors(candidates, dimensions), score_type
    )
    n_groups = max(1, math.ceil(queries.count() / block_rows))

    initial_probes = queries.withColumns(
        {"floor": F.lit(-math.inf), "block": F.lit(0).cast("long")}
    )
    initial_hits = materialize(
        search.run(initial_probes, blocks.where("block = 0"), n_groups)
    )
    top_norms = (
        blocks.where(f"place % {block_rows} = 0 AND block > 0")
        .orderBy("block")
        .select("norm")
        .toArrow()
    )
    later_hits = search.run(
        _later_visits(queries, initial_hits, top_norms["norm"].to_numpy()),
        blocks.where("block > 0"),
        n_groups,
    )
    return rank_top_k(
        initial_hits.union(later_hits) if len(top_norms) else initial_hits, k
    )


def _compute_singular_vectors(
    candidates: DataFrame, dimensions: int
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, by descending singular value, and the number of leading ones."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = as_matrix(batch["vector"], dimensions).astype(float)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    sums = (
        candidates.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    gram = np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), dimensions**2).reshape(
        dimensions, dimensions
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.clip(gram, -1e150, 1e150))
    cum_energy = np.cumsum(eigenvalues[::-1])
    return (
        eigenvectors[:, ::-1].copy(),
        int(np.argmax(cum_energy >= LEADING_ENERGY_RATIO * cum_energy[-1])) + 1,
    )


def _later_visits(
    queries: DataFrame, opening: DataFrame, top_norms: np.ndarray
) -> DataFrame:
    """Replicate each query for every later `block` that could meet its score threshold.

    The threshold, `floor`, is the query's lowest score in `opening`, the matches from the first block.
    """

    @F.arrow_udf("long")
    def count_blocks_to_probe(min_norms: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(-top_norms, -min_norms.to_numpy(), "right"))

    thresholds = opening.groupBy(F.col("query_id").alias("id")).agg(
        F.min("score").cast("double").alias("floor")
    )
    min_norm = F.coalesce(
        F.try_divide("floor", F.col("norm") * (1 + ROUNDING_TOLERANCE)), F.lit(0.0)
    )
    probes = queries.join(thresholds, "id").withColumn(
        "last", count_blocks_to_probe(min_norm)
    )
    return (
        probes.withColumn("block", F.expr("explode(sequence(0, last))"))
        .where("block > 0")
        .drop("last")
    )


@dataclass(frozen=True)
class _BlockSearch:
    k: int
    directions: np.ndarray
    leading: int
    score_type: str

    def run(self, probes: DataFrame, blocks: DataFrame, n_groups: int) -> DataFrame:
        """Search each block with the queries that probe it, hash-partitioned into `n_groups` independent groups."""
        probes = probes.withColumn("group", F.pmod(F.hash("id"), F.lit(n_groups)))
        replicated_blocks = blocks.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        )
        cogrouped = probes.groupBy("block", "group").cogroup(
            replicated_blocks.groupBy("block", "group")
        )

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            return self._best_in_block(queries, block.sort_by("place")).to_table()

        return cogrouped.applyInArrow(
            search_block, f"query_id long, vec_id long, score {self.score_type}"
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leading rotated coordinates, followed by its residual norm.

        The inner product of two such rows is an upper bound on their score.
        """
        rotated = vectors @ self.directions
        return np.column_stack(
            [
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            ]
        )

    def _best_in_block(self, queries: pa.Table, block: pa.Table) -> TopKMatches:
        query_vectors, vectors = (
            as_matrix(table["vector"], len(self.directions))
            for table in (queries, block)
        )
        top_k = TopKMatches(
            queries["id"].to_numpy(), query_vectors, self.k, queries["floor"].to_numpy()
        )
        ids = block["id"].to_numpy()
        norms = block["norm"].to_numpy()
        rotated_queries = self._rotated(query_vectors)
        active, start = np.arange(len(queries)), 0
        while start < len(block) and len(active):
            # Start with small tiles and double their size, so thresholds tighten before many pairs are scored.
            tile = slice(start, start + min(max(start, 2 * self.k), TILE_CANDIDATES))
            upper_bounds = top_k.norms * norms[start]
            active = active[
                upper_bounds[active] * (1 + ROUNDING_TOLERANCE) >= top_k.floors[active]
            ]
            rotated = self._rotated(vectors[tile])
            for batch in split_into_tiles(active):
                thresholds = (
                    top_k.floors[batch] - ROUNDING_TOLERANCE * upper_bounds[batch]
                )
                top_k.admit(
                    batch,
                    ids[tile],
                    vectors[tile],
                    rotated_queries[batch] @ rotated.T >= thresholds[:, None],
                )
            start = tile.stop
        return top_k
