"""Read and write the declared warehouse tables under a single root directory."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.constraints import (
    ConstraintViolation,
    conform_to_schema,
    enforce,
)
from starmart.operators.history import expire_replaced_versions, reopen_versions
from starmart.operators.joins import union_all
from starmart.operators.key_filter import might_match
from starmart.operators.keys import get_max_key
from starmart.schemas import FACT_ORDERS, STAR_SCHEMA, TableSpec
from starmart.session import run_concurrently
from starmart.sources.scratch import new_scratch_path
from starmart.sources.table import Table


class Warehouse:
    """The tables under `root`, e.g. ``dw.dim_date`` at ``root/dw/dim_date``. Only one job may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, or a new one in scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the warehouse at `root`, raising if it is missing so that a mistyped path isn't read as empty."""
        warehouse = cls(spark, root)
        if not any(warehouse.table(spec).exists() for spec in STAR_SCHEMA):
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        columns = {field.name: field.stored_type for field in spec.stored_fields}
        return Table(
            self.spark,
            f"{self.root}/{spec.name.replace('.', '/')}",
            columns,
            spec.partition_column,
        )

    def create(self, specs: Iterable[TableSpec] = STAR_SCHEMA) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        tasks = (
            partial(
                self.table(spec).create, {f.name: f.stored_type for f in spec.fields}
            )
            for spec in specs
        )
        run_concurrently(self.spark, tasks)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared columns. Return an empty DataFrame if the table was never written."""
        return self.read_stored(spec).selectExpr(*spec.columns)

    def read_stored(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared and bookkeeping columns.

        Loads only append new versions to an SCD Type 2 table, so the superseded versions are expired on read.
        """
        table = self.table(spec)
        df = table.read()
        if not (spec.versioned_by and (batch_ids := table.partitions())):
            return df
        new_versions = df.where(F.col("etl_batch_id").isin(batch_ids))
        return expire_replaced_versions(
            reopen_versions(df, batch_ids), new_versions, spec.versioned_by
        )

    def read_versions(
        self,
        spec: TableSpec,
        referencing_df: DataFrame,
        counts: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Like `read_stored`, but prefilter by the keys in `referencing_df` if it is smaller. Extra keys may remain.

        Pass the row `counts` of the SCD Type 2 table and of `referencing_df`, if known, to avoid a scan of each.
        """
        stored_count, referencing_count = counts or (
            self.table(spec).read().count(),
            referencing_df.count(),
        )
        versions = self.read_stored(spec)
        if referencing_count >= stored_count:
            return versions
        return versions.where(
            might_match(referencing_df, [spec.versioned_by], referencing_count)
        )

    def replace(
        self, spec: TableSpec, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Overwrite the table with `df`. All write methods resolve columns with `conform_to_schema`."""
        self.table(spec).replace(conform_to_schema(df, spec.stored_fields, batch))

    def replace_partitions(
        self,
        spec: TableSpec,
        df: DataFrame,
        values: Iterable[object],
        by: str | None = None,
    ) -> None:
        self.table(spec).replace_partitions(
            conform_to_schema(df, spec.stored_fields), values, by
        )

    def append(
        self, spec: TableSpec, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Append rows from outside the regular loads, after validating the combined table against its constraints.

        If the table is partitioned by batch, the rows are assigned to `batch`. New order facts must have keys greater
        than all stored keys, because a load looks for the maximum key only in the most recent write.
        """
        table = self.table(spec)
        if spec.partition_column == "etl_batch_id":
            if batch is None:
                raise ValueError(f"appending to {spec.name} needs a batch")
            df = df.withColumn("etl_batch_id", F.lit(batch.id))
        new_rows = conform_to_schema(df, spec.stored_fields, batch)
        combined = table.read().union(new_rows)
        enforce(combined, spec)
        if (
            spec is FACT_ORDERS
            and not new_rows.where(
                F.col(spec.key) <= get_max_key(table.read(), spec.key)
            ).isEmpty()
        ):
            raise ConstraintViolation(f"{spec.name} refuses keys below its greatest")
        if spec.partition_column:
            affected_partitions = new_rows.select(spec.partition_column).distinct()
            table.replace_partitions(
                combined.join(affected_partitions, spec.partition_column, "left_semi")
            )
        else:
            table.append(new_rows)

    def describe(self, specs: Sequence[TableSpec] = STAR_SCHEMA) -> DataFrame:
        """Read each table's `key_column`, `column_count` and `row_count` from its files, ignoring bookkeeping columns."""

        def describe_table(spec: TableSpec) -> DataFrame:
            bookkeeping_columns = {field.name for field in spec.bookkeeping}
            stored_columns = dict.fromkeys(
                [*self.table(spec).file_columns(), spec.partition_column]
            )
            columns = [
                name
                for name in stored_columns
                if name and name not in bookkeeping_columns
            ]
            return self.read(spec).select(
                F.lit(spec.name).alias("table_name"),
                F.lit(columns[0]).alias("key_column"),
                F.lit(len(columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )

        return union_all(
            run_concurrently(
                self.spark, (partial(describe_table, spec) for spec in specs)
            )
        )

    def register_views(self, specs: Iterable[TableSpec] = STAR_SCHEMA) -> None:
        """Register a snapshot of each table as a Spark SQL temporary view, such as ``fact_orders``.

        In a session from `starmart.session.build_session`, qualified names such as ``dw.fact_orders`` also resolve.
        """
        for spec in specs:
            df = self.read(spec)
            df.createOrReplaceTempView(spec.short_name)
            df.createOrReplaceGlobalTempView(spec.short_name)
