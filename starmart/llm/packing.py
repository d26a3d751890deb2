"""Pack pieces into training sequences using hierarchical best-fit bin packing.

Groups of bounded size are packed independently with best-fit decreasing. Nearly full bins are finalised. Underfull
bins become the items of the next round, and groups are merged in a tree until only one is left.
"""

import bisect
import functools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import unused_column_name, with_struct_fields, with_lookup
from starmart.sources.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    min_fill_ratio: float = 0.995,
    group_items: int = 100_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Sequences have no gaps and hold at most `capacity` tokens.

    Each task packs about `group_items` pieces, regardless of input partitioning or skew. The packing rounds use only
    the lengths. Other columns are shuffled once, or not at all for pieces that fill an entire sequence.

    All rows are preserved, including duplicates, and existing output columns are overwritten. Pieces whose length
    is null, below 1 or above `capacity` get nulls. Pieces of equal length are placed in read order.
    Empty input returns an empty DataFrame.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    id_col = unused_column_name(pieces)
    size = F.col(length).cast("long")
    pieces_with_id = materialize(
        pieces.withColumn(id_col, F.monotonically_increasing_id())
    )
    needs_packing = F.coalesce(size.between(1, capacity - 1), F.lit(False))
    items = pieces_with_id.where(needs_packing).select(
        F.col(id_col).alias("item"), size.alias("size")
    )
    placements = _assign_bins(
        items, capacity, math.ceil(min_fill_ratio * capacity), group_items, fan_in
    )
    packed = with_lookup(
        pieces_with_id.where(needs_packing),
        {"item": F.col(id_col)},
        placements,
        lambda df, placement: with_struct_fields(
            df,
            F.struct(
                placement.bin.alias("sequence_id"), placement.offset.alias("offset")
            ),
        ),
    )
    standalone_placement = F.struct(
        F.col(id_col).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    full_or_invalid = with_struct_fields(
        pieces_with_id.where(~needs_packing),
        F.when(size == capacity, standalone_placement),
    )
    return packed.union(full_or_invalid).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `token_ids`, `doc_ids` and `offsets` of its pieces."""
    grouped = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    sequences = grouped.agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        )
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.withColumn("token_ids", token_ids).selectExpr(
        "sequence_id",
        "token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _assign_bins(
    items: DataFrame, capacity: int, min_fill: int, group_items: int, fan_in: int
) -> DataFrame:
    """Return the final `bin` and `offset` of each `item`. A bin's id is the id of its first item."""
    num_groups = max(1, math.ceil(items.count() / group_items))
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(num_groups)))
    max_open_bins = max(1, group_items // fan_in)

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, min_fill, max_open_bins)

    rounds = []
    while True:
        schema = "item long, bin long, offset long, open_size long, group long"
        rounds.append(materialize(items.groupBy("group").applyInArrow(pack, schema)))
        if num_groups == 1:
            return functools.reduce(
                _compose_placements,
                (df.select("item", "bin", "offset") for df in reversed(rounds)),
            )
        open_bins = rounds[-1].where("open_size > 0")
        items = open_bins.selectExpr(
            "bin AS item", "open_size AS size", f"group DIV {fan_in} AS group"
        )
        num_groups = math.ceil(num_groups / fan_in)


def _compose_placements(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap the bins and offsets of an earlier round using the placements from later rounds."""
    joined = earlier.join(later.toDF("bin", "outer_bin", "outer_offset"), "bin", "left")
    return joined.selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(outer_offset, 0) AS offset",
    )


def _pack_group(
    group: pa.Table, capacity: int, min_fill: int, max_open_bins: int
) -> pa.Table:
    """Pack one group into bins. The first item of each open bin stores the bin's size in `open_size`.

    Only the `max_open_bins` emptiest bins stay open, which bounds group sizes in the next round. The rest are final.
    """
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    sizes = group["size"].to_numpy()
    first_items, offsets = best_fit(sizes.tolist(), capacity)
    bin_sizes = np.bincount(first_items, sizes, len(items)).astype(np.int64)
    underfull = np.flatnonzero((bin_sizes > 0) & (bin_sizes < min_fill))
    open_bins = underfull[
        np.argsort(bin_sizes[underfull], kind="stable")[:max_open_bins]
    ]
    open_size = np.zeros_like(bin_sizes)
    open_size[open_bins] = bin_sizes[open_bins]
    return pa.table(
        {
            "item": items,
            "bin": items[first_items],
            "offset": offsets,
            "open_size": open_size,
            "group": group["group"],
        }
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order by best fit. For each item, return the index of its bin's first item and its own offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    first_items, offsets = [], []
    for index, size in enumerate(sizes):
        best_index = bisect.bisect_left(free_spaces, size)
        if best_index == len(free_spaces):
            free_space, first_item = capacity, index
        else:
            free_space = free_spaces[best_index]
            first_item = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(first_item)
        first_items.append(first_item)
        offsets.append(capacity - free_space)
    return first_items, offsets
