"""Tests that compare the generic operators with brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.numbers import rounded_mean
from starmart.operators import ordered
from starmart.operators.components import connected_components
from starmart.operators.joins import many_to_many_join, spread_join
from starmart.operators.keys import assign_surrogate_keys, add_row_numbers
from starmart.operators.pairs import count_cooccurrences
from starmart.sources.literals import create_literal_df
from tests.comparing import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


def test_join_with_aggregate_splits_skewed_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    totals_df = spark.range(60_000).groupBy(F.expr("id DIV 10 AS key")).count()
    joined_rows = (
        spread_join(facts_df, totals_df, "key", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        (row[:3] for row in joined_rows),
        facts_df.join(totals_df, "key", "left").collect(),
    )
    assert (
        max(Counter(row.task for row in joined_rows if row.key == 0).values()) <= 10_000
    )


def test_null_safe_join_is_opt_in(spark):
    df = create_literal_df(spark, [(None,), ("a",)], {"key": "string"})
    assert spread_join(df, df, "key").count() == 1
    assert spread_join(df, df, "key", nulls_match=True).count() == 2


@pytest.mark.parametrize("max_group_rows", ["100000", "50"])
def test_scans_match_window_functions(spark, configure, max_group_rows):
    configure({ordered.MAX_GROUP_ROWS_SETTING: max_group_rows, **NO_COALESCE_CONF})
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 200 END AS key",
        "id",
        "IF(pmod(hash(id), 300) = 0, id, NULL) AS rare",
    )
    scanned_groups = (
        ordered.OrderedGroups.of(df, ["key"], [F.desc("id")])
        .where("id % 5 > 0")
        .scan(
            a=ordered.previous_non_null("rare"),
            b=ordered.next_value("id"),
            c=ordered.preceding_sum("id"),
            d=ordered.group_sum("id"),
        )
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = df.where("id % 5 > 0").select(
        "*",
        F.last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead("id").over(window),
        F.sum("id").over(window) - F.col("id"),
        F.sum("id").over(Window.partitionBy("key")),
    )
    assert_same_rows(scanned_groups.rows.collect(), expected_df.collect())


def test_scan_splits_large_group_across_partitions(spark, configure):
    configure(
        {
            ordered.MAX_GROUP_ROWS_SETTING: "100",
            "spark.sql.shuffle.partitions": "32",
            **NO_COALESCE_CONF,
        }
    )
    groups = ordered.OrderedGroups.of(
        spark.range(8000).selectExpr("id DIV 8000 AS key", "id"), ["key"], ["id"]
    )
    scanned_df = groups.scan(before=ordered.preceding_sum(F.lit(1))).rows.where(
        "before = id"
    )
    assert scanned_df.count() == 8000
    assert get_max_partition_size(scanned_df) < 2000


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_contiguous_and_ordered_regardless_of_partitioning(
    spark, configure, partitions
):
    configure(NO_COALESCE_CONF)
    names_df = spark.range(0, 500, numPartitions=partitions).selectExpr(
        "string(id) AS name"
    )
    keys = dict(assign_surrogate_keys(names_df, "key", ["name"], after=40).collect())
    assert keys == {
        name: key for key, name in enumerate(sorted(map(str, range(500))), start=41)
    }


def test_row_numbering_handles_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).where("id DIV 10 IN (2, 3, 7)")
    assert [
        row.key for row in add_row_numbers(df, "key").orderBy("id").collect()
    ] == list(range(1, 31))
    assert add_row_numbers(df.where("id < 0"), "key").count() == 0


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_literal_df(spark, rows, {"basket": "int", "item": "int"})


@pytest.mark.parametrize("tile_size", [1, 4, 64])
def test_cooccurrence_counts_match_brute_force(spark, tile_size):
    rng = random.Random(tile_size)
    baskets = [
        rng.choices(range(90), k=size)
        for size in [200, 120, 40, 40, 12, *rng.choices(range(1, 7), k=80)]
    ]
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair
        for items in baskets
        for pair in itertools.combinations(sorted(set(items)), 2)
    )
    result = count_cooccurrences(create_basket_items_df(spark, baskets), tile_size)
    assert_same_rows(
        result.pairs.collect(),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )
    assert result.basket_count == len(baskets)


def test_cooccurrences_avoid_pair_explosion_for_large_basket(spark):
    # Enumerating all pairs in the 300,000-item basket would produce 45 billion rows.
    basket_items_df = spark.range(300_000).selectExpr(
        "explode(array(-1, id DIV 2)) AS basket", "id AS item"
    )
    pairs_df = count_cooccurrences(basket_items_df).pairs
    assert pairs_df.groupBy(F.expr("item_b - item_a"), "shared").count().collect() == [
        (1, 2, 150_000)
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *(rng.sample(range(300, 600), 2) for _ in range(170)),
    ]
    edges += [(999, leaf) for leaf in range(600, 700)] * 2
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    expected = {}
    for start in sorted(neighbours):
        frontier = {start} - expected.keys()
        while frontier:
            expected |= dict.fromkeys(frontier, start)
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - expected.keys()
    components_df = connected_components(
        create_literal_df(spark, edges, {"a": "int", "b": "int"}), "a", "b"
    )
    assert_same_rows(components_df.collect(), expected.items())


@pytest.mark.parametrize(
    ("rows", "value", "mean"),
    [
        (100_000, "IF(id < 496, 4, 3)", "3.00"),
        (200, "IF(id < 1, 2, 1)", "1.01"),
        (200, "IF(id < 1, -2, -1)", "-1.01"),
    ],
)
def test_mean_is_rounded_once_with_ties_away_from_zero(spark, rows, value, mean):
    assert spark.range(rows).selectExpr(f"{value} AS score").agg(
        rounded_mean("score", 2)
    ).first()[0] == Decimal(mean)


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "exact copies"])
def test_many_to_many_join_splits_key_skewed_on_both_sides(spark, configure, value):
    spark_defaults = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    }
    configure(
        {
            **spark_defaults,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    left_df = spark.range(400_000).selectExpr(
        "IF(id < 5000, -1, id) AS key", f"{value} AS a"
    )
    right_df = left_df.toDF("key", "b")
    agg_exprs = F.count("*"), F.sum(F.hash("key", "a", "b"))
    partition_stats = (
        many_to_many_join(left_df, right_df, "key")
        .groupBy(F.spark_partition_id())
        .agg(*agg_exprs)
        .collect()
    )
    _, row_counts, checksums = zip(*partition_stats)
    assert (sum(row_counts), sum(checksums)) == left_df.join(right_df, "key").agg(
        *agg_exprs
    ).first()
    assert max(row_counts) < sum(row_counts) / 5
