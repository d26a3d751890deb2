"""Skew-resistant join and union helpers."""

import functools
import zlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.key_filter import might_match, might_be_duplicate
from starmart.sources.scratch import materialize

# Up to this many left rows per key, join output scales with the size of the right input, which Spark can measure.
SKEWED_KEY_ROWS = 32
# Approximate number of rows per side in one tile (a pair of salt buckets) of a hot key.
TILE_ROWS = 512
# Rows whose numbers differ only in this many low-order bits are shuffled to the same partition.
_RUN_BITS = 4


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffles and nothing
    downstream relies on their partitioning. That fails in the most common case: joining a table that was just
    aggregated by the join key. Also joining on the key's hash gives the join its own partitioning. Spark's size
    checks still decide whether to broadcast a side instead.

    `how` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and `where` is an additional join condition. The
    result has the columns of `left`, followed by the non-key columns of `right`.

    Unless `nulls_match` is set, left rows with a null key never match, so any task can process them. They are
    distributed by the `spread_nulls_by` column if given, and otherwise share a partition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    # The hash is not a column, so it isn't shuffled. The seed stops successive joins on a key from sharing partitions.
    seed = zlib.crc32(repr((left.columns, right.columns, how)).encode())
    hash_inputs = list(keys)
    if spread_nulls_by and not nulls_match:
        # hash() ignores nulls, so this does not change the hash of a row whose keys are all non-null.
        hash_inputs += [f"IF({key} IS NULL, {spread_nulls_by}, NULL)" for key in keys]
    same_hash = " = ".join(
        f"hash({seed}, {', '.join(exprs)})"
        for exprs in (hash_inputs, right_aliases.values())
    )
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            [same_hash, *(f"{k} {equality_op} {r}" for k, r in right_aliases.items())]
        )
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop(*right_aliases.values())


def look_up_by_distinct_keys(
    rows: DataFrame, keys: Sequence[str], lookup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `lookup`, which joins on each of several wide `keys` in turn, while shuffling `rows` only once.

    The joins run on the distinct key combinations, which suits correlated keys such as a product and its seller.
    Rows are shuffled with a hash in place of the keys, unless there is a hash collision.
    """
    distinct_keys = materialize(rows.select(*keys).distinct())
    lookup_df = lookup(distinct_keys)
    fingerprint = _fingerprint(keys)
    if not distinct_keys.groupBy(fingerprint).count().where("count > 1").isEmpty():
        return spread_join(rows, lookup_df, keys, nulls_match=True)
    hashed = rows.withColumn("_fingerprint", fingerprint).drop(*keys)
    return spread_join(
        hashed, lookup_df.withColumn("_fingerprint", fingerprint), "_fingerprint"
    ).drop("_fingerprint")


def _fingerprint(keys: Sequence[str]) -> Column:
    """Hash the keys with a null flag for each, since xxhash64 ignores nulls and would lose their positions."""
    return F.xxhash64(*keys, *map(F.isnull, keys))


def locality_preserving_join(
    left: DataFrame, right: DataFrame, row_number_col: str
) -> DataFrame:
    """Inner join on a unique integer column, keeping runs of consecutive rows in the same partition.

    Adjacent rows, such as the lines of an order, share many values. Shuffled together they compress to about half
    the size, and subsequent joins of this kind don't reshuffle them.
    """
    # Use XOR because a plain equality between the two sides would become part of the shuffle key.
    same_run = (
        f"shiftright({row_number_col}, {_RUN_BITS}) = shiftright(_number, {_RUN_BITS})"
    )
    condition = F.expr(f"{same_run} AND ({row_number_col} ^ _number) = 0")
    return left.join(
        right.withColumnRenamed(row_number_col, "_number"), condition
    ).drop("_number")


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a `spread_join` where few `left` rows match, shuffling only those that pass a Bloom filter.

    Both sides are read more than once, so they should be materialized or cheap to compute.
    """
    is_candidate = might_match(right, [on] if isinstance(on, str) else on)
    joined = spread_join(
        left.where(is_candidate), right, on, how, nulls_match=nulls_match
    )
    return (
        union_all([joined, left.where(~is_candidate)])
        if how in ("left", "left_anti")
        else joined
    )


def keep_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `known`. Anti-joins the missing keys to minimize shuffling when nearly all match."""
    non_null_rows = rows.where(F.col(key).isNotNull())
    missing_keys = materialize(find_missing_keys(non_null_rows, known, key))
    return sparse_join(non_null_rows, missing_keys, key, "left_anti")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    where: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner join with salting to handle keys that are frequent on both sides.

    AQE detects skew from input bytes, so it leaves a 5,000 x 5,000 row match in one task. Here the rows of a hot
    key are split into salt buckets on each side, and each pair of buckets forms a tile that any task can process.
    Pass the side with fewer duplicate keys as `left`: only its key column is read to detect hot keys.
    `sized_by` is a cheaper DataFrame with the same keys to read instead; it never affects the result.
    """
    left_keys = (left if sized_by is None else sized_by).where(F.col(key).isNotNull())
    if not may_have_hot_keys(left_keys, key):
        return spread_join(left, right, key, where=where)
    hot_keys = _salt_buckets_per_key(left_keys, key, "_left_parts", SKEWED_KEY_ROWS)
    hot_keys = materialize(
        hot_keys.join(_salt_buckets_per_key(right, key, "_right_parts", 0), key)
    )
    salted_key = [key, "_left_part", "_right_part"]
    # Set the partition count explicitly, or AQE would coalesce the tiles because of their small input size.
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_tiles = _salt_hot_keys(
        left, hot_keys, key, "_left_part", "_right_part"
    ).repartition(partitions, *salted_key)
    right_tiles = _salt_hot_keys(
        right, hot_keys, key, "_right_part", "_left_part"
    ).repartition(partitions, *salted_key)
    salted = left_tiles.join(right_tiles, salted_key).drop("_left_part", "_right_part")
    unsalted = spread_join(
        spread_join(left, hot_keys.select(key), key, "left_anti"),
        right,
        key,
        where=where,
    )
    return unsalted.unionByName(salted if where is None else salted.where(where))


def may_have_hot_keys(rows: DataFrame, key: str) -> bool:
    """Return False only if no key has more than `SKEWED_KEY_ROWS` rows. Counts hashes, which are smaller than keys."""
    hash_counts = rows.where(F.col(key).isNotNull()).groupBy(F.hash(key)).count()
    return not hash_counts.where(F.col("count") > SKEWED_KEY_ROWS).isEmpty()


def _salt_buckets_per_key(
    rows: DataFrame, key: str, name: str, row_threshold: int
) -> DataFrame:
    key_counts = (
        rows.groupBy(key)
        .agg(F.count("*").alias(name))
        .where(F.col(name) > row_threshold)
    )
    return key_counts.withColumn(name, F.ceil(F.col(name) / TILE_ROWS))


def _salt_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, key: str, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each hot-key row to a salt bucket and replicate it for every bucket on the other side.

    Identical rows are counted and distributed round-robin. A random salt would also spread them, but could drop or
    duplicate rows when a task is retried.
    """
    grouped = spread_join(rows, hot_keys, key).groupBy(
        *rows.columns, "_left_parts", "_right_parts"
    )
    with_offsets = grouped.agg(F.count("*").alias("_copies")).withColumn(
        "_turn", F.expr(f"explode(sequence(0, least(_copies, {salt_col}s) - 1))")
    )
    return (
        with_offsets.withColumn(
            salt_col,
            F.pmod(F.hash(*rows.columns) + F.col("_turn"), F.col(f"{salt_col}s")),
        )
        .repartition(key, salt_col)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(_turn, _copies - 1, {salt_col}s))")
        )
        .select(
            *rows.columns,
            salt_col,
            F.expr(f"explode(sequence(0, {other_salt_col}s - 1)) AS {other_salt_col}"),
        )
    )


def with_group_minimum(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply `enrich`, then add the minimum `value` among the enriched rows with the same keys.

    Intended for nearly unique keys: only possible duplicates are grouped, so the other rows avoid a shuffle.
    """
    maybe_duplicate = might_be_duplicate(rows, keys)
    minimums = materialize(
        enrich(rows.where(maybe_duplicate))
        .groupBy(*keys)
        .agg(F.min(value).alias("_least"))
    )
    joined = union_all(
        [
            spread_join(rows.where(maybe_duplicate), minimums, keys, "left"),
            rows.where(~maybe_duplicate),
        ]
    )
    return enrich(joined).withColumn(name, F.coalesce("_least", value)).drop("_least")


def find_missing_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of `rows` with no match in `known`, including null. Keys are deduplicated map-side."""
    flagged = rows.selectExpr(key, "false AS _known").union(
        known.selectExpr(key, f"{key} IS NOT NULL")
    )
    return (
        flagged.groupBy(key)
        .agg(F.max("_known").alias("_known"))
        .where("NOT _known")
        .drop("_known")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
