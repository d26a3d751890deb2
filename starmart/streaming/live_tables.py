"""Tables maintained by streaming queries. Each is stored in its own directory, together with its checkpoint."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.calendar import month_start
from starmart.functions.numbers import MONEY_TYPE, sum_or_zero
from starmart.functions.orders import is_revenue_status
from starmart.operators.joins import many_to_many_join, spread_join, union_all
from starmart.plans.lines import build_order_headers
from starmart.plans.status_changes import COMPLETE_UPDATE_CONDITION, latest_delivery
from starmart.schemas import INPUT_TABLES, SOURCE_COLUMNS
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.table import Table
from starmart.streaming.runner import deduplicate_stream, start
from starmart.streaming.state import (
    MicroBatchJournal,
    OrderLookup,
    lookup_bucketed_orders,
    order_bucket,
)


class LiveTable:
    """Base class for a stream whose checkpoint and output tables share a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._checkpoint = f"{folder}/checkpoint"
        self._journals: list[MicroBatchJournal] = []

    def compact(self) -> None:
        """Compact the micro-batch directories of a stopped stream. A running stream compacts automatically."""
        for journal in self._journals:
            journal.fold()

    def _journal(
        self,
        name: str,
        columns: Mapping[str, str],
        compaction_column: str | None = None,
    ) -> MicroBatchJournal:
        self._journals.append(
            MicroBatchJournal(
                self._spark, f"{self._folder}/{name}", columns, compaction_column
            )
        )
        return self._journals[-1]


class DistinctItems(LiveTable):
    """Deduplicated order items. Rows are duplicates if they match on everything except the extract date."""

    COLUMNS = SOURCE_COLUMNS["order_items"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._items = self._journal("items", self.COLUMNS)

    def follow(
        self, items: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        new_items = deduplicate_stream(items.select(*self.COLUMNS))
        return start(
            new_items, self._checkpoint, self._items.store, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        return self._items.read()


class DailyRevenue(LiveTable):
    """Daily orders, line items and revenue. Orders are deduplicated, and late ones count on their purchase date."""

    COLUMNS = {
        "purchase_date": "date",
        "orders": "bigint",
        "line_items": "bigint",
        "revenue": MONEY_TYPE,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._additions = self._journal("additions", self.COLUMNS)
        self._totals = Table(spark, f"{folder}/totals", self.COLUMNS)

    def follow(
        self, orders: DataFrame, items: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of orders, looking up their prices in the complete, static `items` table."""
        item_metrics = items.selectExpr(
            "order_id", "1 AS line_items", "price AS revenue"
        )
        item_lookup = OrderLookup(item_metrics, f"{self._folder}/items")
        revenue_orders = (
            build_order_headers(orders)
            .where(is_revenue_status())
            .select("order_id", "purchase_date")
            .dropna()
        )

        def process_batch(new_orders: DataFrame, micro_batch: str) -> None:
            new_orders = materialize(new_orders)
            order_lines = spread_join(
                item_lookup.of_orders(new_orders.select("order_id")),
                new_orders,
                "order_id",
            )
            increments = union_all(
                [order_lines, new_orders.withColumn("orders", F.lit(1))]
            )
            self._additions.store(self._per_day(increments), micro_batch)
            self._totals.replace(self._per_day(self._additions.read()))

        return start(
            deduplicate_stream(revenue_orders),
            self._checkpoint,
            process_batch,
            trigger_interval,
            "update",
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    @staticmethod
    def _per_day(df: DataFrame) -> DataFrame:
        return df.groupBy("purchase_date").agg(
            F.sum("orders").alias("orders"),
            F.expr("coalesce(sum(line_items), 0) AS line_items"),
            sum_or_zero("revenue").alias("revenue"),
        )


class OrderStatus(LiveTable):
    """Each order's latest status and delivery time, from change events that may be duplicated or out of order."""

    COLUMNS = {
        "order_id": "string",
        "order_status": "string",
        "updated_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "changes": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._changes = self._journal(
            "changes", {**INPUT_TABLES["raw_order_updates"], "bucket": "int"}, "bucket"
        )
        self._orders = Table(
            spark,
            f"{folder}/orders",
            {**self.COLUMNS, "updated_month": "date"},
            "updated_month",
        )

    def follow(
        self, updates: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            updates.where(COMPLETE_UPDATE_CONDITION),
            self._checkpoint,
            self._store,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._orders.read().drop("updated_month")

    def _store(self, updates: DataFrame, micro_batch: str) -> None:
        """Upsert the affected orders, recomputing them from their full change history so that replays are idempotent.

        Changes are bucketed by order ID, and only the buckets of affected orders are read. Orders are partitioned by
        the month of their latest change, and only an affected order's old and new partitions are read and rewritten.
        """
        new_changes = self._changes.store(
            updates.withColumn("bucket", order_bucket()), micro_batch
        ).drop("bucket")
        prior_changes = lookup_bucketed_orders(
            self._changes.read(without=micro_batch),
            new_changes.select("order_id").distinct(),
        )
        month = month_start(F.col("updated_at").cast("date"))
        updated_orders = materialize(
            self._latest(prior_changes.union(new_changes)).withColumn(
                "updated_month", month
            )
        )
        prior_update_times = prior_changes.groupBy("order_id").agg(
            F.max("updated_at").alias("updated_at")
        )
        affected_months = [
            row[0]
            for row in prior_update_times.select(month)
            .union(updated_orders.select(month))
            .distinct()
            .collect()
        ]
        existing_orders = self._orders.read().where(
            F.col("updated_month").isin(affected_months)
        )
        unchanged_orders = existing_orders.join(updated_orders, "order_id", "left_anti")
        self._orders.replace_partitions(
            unchanged_orders.unionByName(updated_orders).hint(
                "rebalance", "updated_month"
            ),
            affected_months,
        )

    @staticmethod
    def _latest(changes: DataFrame) -> DataFrame:
        distinct_changes = changes.groupBy(
            "order_id", "updated_at", "order_status"
        ).agg(F.max("row_id").alias("row_id"), latest_delivery().alias("delivery"))
        return distinct_changes.groupBy("order_id").agg(
            F.expr("max_by(order_status, struct(updated_at, row_id)) AS order_status"),
            F.max("updated_at").alias("updated_at"),
            F.expr("max(delivery).delivered_at AS delivered_at"),
            F.count("*").alias("changes"),
        )


class PaymentMatches(LiveTable):
    """Order rows joined to payments extracted within `max_days` of them, plus the order rows that are still unpaid.

    Spark's stream-stream join sends all rows of an order to one task. Instead, both streams are journaled by day, and
    each micro-batch is matched against the days within the join window using batch joins, which can split skewed keys.
    """

    _ORDER = {"order_id": "string", "order_status": "string", "order_extract": "date"}
    _PAYMENT = {
        "order_id": "string",
        "payment_extract": "date",
        "payment_type": "string",
        "payment_value": "decimal(10,2)",
    }

    def __init__(self, spark: SparkSession, folder: str, max_days: int = 100):
        super().__init__(spark, folder)
        self._max_days = max_days
        self._arrivals = self._journal(
            "arrivals", self._ORDER | self._PAYMENT | {"day": "date"}, "day"
        )
        self._pairs = self._journal("pairs", self._ORDER | self._PAYMENT)
        self._unpaid = Table(
            spark,
            f"{folder}/unpaid",
            {**self._ORDER, "micro_batch": "string"},
            "order_extract",
        )

    def follow(
        self,
        orders: DataFrame,
        payments: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Consume the order and payment streams. Either may lag arbitrarily far behind the other."""
        order_events = orders.withColumnRenamed("extract_date", "order_extract").select(
            *self._ORDER
        )
        payment_events = payments.withColumnRenamed(
            "extract_date", "payment_extract"
        ).select(*self._PAYMENT)
        return start(
            union_all([order_events, payment_events]).where("order_id IS NOT NULL"),
            self._checkpoint,
            self._store,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the matched pairs, plus the currently unmatched order rows with null payment columns."""
        return union_all([self._pairs.read(), self._unpaid.read().drop("micro_batch")])

    def _store(self, events: DataFrame, micro_batch: str) -> None:
        dated_events = events.withColumn(
            "day", F.coalesce("order_extract", "payment_extract")
        )
        new_events = self._arrivals.store(dated_events, micro_batch)
        min_day, max_day = new_events.agg(F.min("day"), F.max("day")).collect()[0]
        if min_day is None:
            return
        window_start = F.date_sub(F.lit(min_day), self._max_days)
        window_end = F.date_add(F.lit(max_day), self._max_days)
        prior_events = self._arrivals.read(without=micro_batch).where(
            F.col("day").between(window_start, window_end)
        )
        new_orders, prior_orders = (
            df.where("order_extract = day").select(*self._ORDER)
            for df in (new_events, prior_events)
        )
        new_payments, prior_payments = (
            df.where("payment_extract = day").select(*self._PAYMENT)
            for df in (new_events, prior_events)
        )
        payments = prior_payments.union(new_payments)
        within_window = (
            F.abs(F.datediff("payment_extract", "order_extract")) <= self._max_days
        )
        join_inputs = (new_orders, payments), (prior_orders, new_payments)
        pairs = union_all(
            many_to_many_join(*sides, "order_id", where=within_window)
            for sides in join_inputs
        )

        affected_days = [
            day
            for day in map(date.fromisoformat, self._unpaid.partitions())
            if max(min_day - day, day - max_day).days <= self._max_days
        ]
        prior_unpaid = self._unpaid.read().where(
            F.col("order_extract").isin(affected_days)
            & (F.col("micro_batch") != micro_batch)
        )
        candidates = prior_unpaid.unionByName(
            new_orders.withColumn("micro_batch", F.lit(micro_batch))
        )
        payment_dates = payments.select("order_id", "payment_extract").distinct()
        unpaid = spread_join(
            candidates, payment_dates, "order_id", "left_anti", where=within_window
        )
        run_concurrently(
            self._spark,
            [
                lambda: self._pairs.store(pairs, micro_batch),
                lambda: self._unpaid.replace_partitions(unpaid, affected_days),
            ],
        )
