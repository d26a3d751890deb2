"""Find item pairs that co-occur in at least two baskets, without enumerating all pairs in a very large basket.

This uses prefix filtering as in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each item's largest
basket is withheld from candidate generation if it exceeds the tile size. Two items can share at most one withheld
basket, so a pair with two shared baskets is still generated from another, and a single lookup completes its count.
A basket far larger than the rest is withheld for all its items and generates no pairs. The items remaining in other
large baskets also occur in larger ones; they are paired in bounded-size tiles distributed across tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import spread_join
from starmart.operators.ordered import OrderedGroups, previous_non_null
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

TILE_SIZE = 64


class CoOccurrence(NamedTuple):
    """`pairs` has `item_a` < `item_b`, `shared`, `baskets_a` and `baskets_b`; `items` has `item` and `baskets`."""

    pairs: DataFrame
    items: DataFrame
    basket_count: int


def count_adjacent_cooccurrences(basket_items: DataFrame) -> CoOccurrence:
    """Like `count_cooccurrences`, but count a basket only if the two items are adjacent in it.

    Items are ordered by their minimum `place`, with ties broken by item. A basket of n items yields n - 1 pairs.
    """
    positions = materialize(
        basket_items.groupBy("basket", "item").agg(F.min("place").alias("place"))
    )
    lagged = (
        OrderedGroups.of(positions, ["basket"], ["place", "item"])
        .scan(before=previous_non_null("item"))
        .rows
    )
    adjacent = lagged.where("before IS NOT NULL")
    canonical_pairs = adjacent.selectExpr(
        "least(item, before) AS item_a", "greatest(item, before) AS item_b"
    )
    pairs = (
        canonical_pairs.groupBy("item_a", "item_b")
        .agg(F.count("*").alias("shared"))
        .where("shared > 1")
    )
    items = materialize(positions.groupBy("item").agg(F.count("*").alias("baskets")))
    for side in "ab":
        pairs = spread_join(
            pairs, items.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return CoOccurrence(pairs, items, positions.select("basket").distinct().count())


def count_cooccurrences(
    basket_items: DataFrame, tile_size: int = TILE_SIZE
) -> CoOccurrence:
    """Count co-occurrences from rows with non-null `basket` and `item` columns. Duplicate rows are ignored."""
    basket_items = basket_items.select("basket", "item").distinct()
    with_sizes = materialize(
        spread_join(
            basket_items,
            basket_items.groupBy("basket").agg(F.count("*").alias("size")),
            "basket",
        )
    )
    large_basket_items = with_sizes.where(f"size > {tile_size}")
    largest_baskets = large_basket_items.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("withheld")
    )
    item_stats = (
        with_sizes.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .join(largest_baskets, "item", "left")
    )
    basket_total = (
        with_sizes.groupBy("size")
        .count()
        .selectExpr("coalesce(sum(count DIV size), 0)")
    )
    items, (basket_count,) = run_concurrently(
        with_sizes.sparkSession, [lambda: materialize(item_stats), basket_total.first]
    )

    prefix_rows = spread_join(
        with_sizes.where("size > 1"), items.where("baskets > 1"), "item"
    ).where("NOT basket <=> withheld.basket")
    candidates = (
        _generate_tiled_pairs(prefix_rows, tile_size)
        .groupBy("item_a", "item_b", "both_withhold")
        .agg(F.count("*").alias("met"))
        .where("met > 1 OR both_withhold")
    )
    for side in "ab":
        suffixed_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        candidates = spread_join(candidates, suffixed_items, f"item_{side}")

    # Only the smaller of the two withheld baskets can contain both items.
    probes = candidates.selectExpr(
        "*",
        "IF(both_withhold, least(withheld_a, withheld_b).basket, NULL) AS basket",
        "IF(withheld_a < withheld_b, item_b, item_a) AS item",
    )
    memberships = large_basket_items.selectExpr("basket", "item", "1 AS found")
    pairs = spread_join(probes, memberships, ["basket", "item"], "left").selectExpr(
        "item_a",
        "item_b",
        "met + coalesce(found, 0) AS shared",
        "baskets_a",
        "baskets_b",
    )
    return CoOccurrence(pairs.where("shared > 1"), items.drop("withheld"), basket_count)


def _generate_tiled_pairs(prefix_rows: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket into chunks of about `tile_size` items, and pair items within and across chunks."""
    chunks = (
        prefix_rows.selectExpr("*", f"CAST(ceil(size / {tile_size}) AS int) AS chunks")
        .groupBy("basket", "chunks", F.expr("pmod(hash(item), chunks) AS chunk"))
        .agg(
            F.expr(
                "collect_list(struct(item, withheld IS NOT NULL AS withholds)) AS members"
            )
        )
    )
    large_basket_chunks = chunks.where("chunks > 1")
    row_chunks = large_basket_chunks.where("chunk < chunks - 1").selectExpr(
        "basket",
        "chunk AS row",
        "explode(sequence(chunk + 1, chunks - 1)) AS col",
        "members AS these",
    )
    col_chunks = large_basket_chunks.where("chunk > 0").selectExpr(
        "basket",
        "explode(sequence(0, chunk - 1)) AS row",
        "chunk AS col",
        "members AS those",
    )
    diagonal = chunks.selectExpr(
        "members AS these", "members AS those", "true AS same_chunk"
    )
    off_diagonal = row_chunks.join(
        col_chunks.hint("merge"), ["basket", "row", "col"]
    ).selectExpr("these", "those", "false")
    return (
        diagonal.union(off_diagonal)
        .selectExpr("explode(these) AS this", "those", "same_chunk")
        .selectExpr("this", "explode(those) AS that", "same_chunk")
        .where("this.item < that.item OR NOT same_chunk")
        .selectExpr(
            "least(this.item, that.item) AS item_a",
            "greatest(this.item, that.item) AS item_b",
            "this.withholds AND that.withholds AS both_withhold",
        )
    )
