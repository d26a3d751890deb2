"""State persisted between micro-batches, partitioned so that each micro-batch reads only what it needs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.lines import of_orders
from starmart.sources.table import Table

NUM_ORDER_BUCKETS = 256
# A journal is compacted once it has this many write directories.
MAX_JOURNAL_FOLDERS = 30


def order_bucket() -> Column:
    return F.pmod(F.hash("order_id"), F.lit(NUM_ORDER_BUCKETS))


def lookup_bucketed_orders(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return the rows for `order_ids` from a table partitioned by `bucket`, scanning only the matching buckets."""
    return of_orders(_prune_buckets(df, order_ids), order_ids)


def _prune_buckets(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    buckets = [row[0] for row in order_ids.select(order_bucket()).distinct().collect()]
    return df.where(F.col("bucket").isin(buckets)).drop("bucket")


class MicroBatchJournal:
    """A table partitioned by micro-batch. Writing a micro-batch again overwrites it.

    Earlier micro-batches are periodically compacted into a single write, partitioned by `folded_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        folded_by: str | None = None,
    ):
        self._table = Table(
            spark, path, {**columns, "micro_batch": "string"}, "micro_batch"
        )
        self._folders_by = [folded_by] if folded_by else []

    def store(self, df: DataFrame, micro_batch: str) -> DataFrame:
        """Write a micro-batch and return a DataFrame that reads back only its rows."""
        if len(self._table.live_folders()) >= MAX_JOURNAL_FOLDERS:
            self.fold()
        self._table.replace_partitions(
            df.withColumn("micro_batch", F.lit(micro_batch)), [micro_batch]
        )
        return next(self._table.latest_writes()).drop("micro_batch")

    def read(self, without: str | None = None) -> DataFrame:
        df = self._table.read()
        if without:
            df = df.where(F.col("micro_batch") != without)
        return df.drop("micro_batch")

    def fold(self) -> None:
        self._table.replace(
            self._table.read().hint("rebalance", *self._folders_by), self._folders_by
        )


class OrderLookup:
    """A static lookup table that a stream queries by order ID for each micro-batch.

    The first micro-batch reads the source directly, since it is often a backlog and the only batch. If more follow,
    the table is copied once to `path`, partitioned by a hash bucket of the order ID.
    """

    def __init__(self, df: DataFrame, path: str):
        self._rows = df
        self._copy = Table(df.sparkSession, path, {**dict(df.dtypes), "bucket": "int"})
        self._lookups = 0

    def of_orders(self, order_ids: DataFrame) -> DataFrame:
        return of_orders(self.holding(order_ids), order_ids)

    def holding(self, order_ids: DataFrame) -> DataFrame:
        """Return a subset of the table that contains all rows for `order_ids`, and possibly others."""
        self._lookups += 1
        if self._lookups == 1:
            return self._rows
        if self._lookups == 2:
            self._copy.replace(
                self._rows.withColumn("bucket", order_bucket()).hint(
                    "rebalance", "bucket"
                ),
                ["bucket"],
            )
            self._rows = self._copy.read()
        return _prune_buckets(self._rows, order_ids)
