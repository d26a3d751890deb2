"""Readers for the raw tables in a data directory and the nine sources used by a load."""

import functools
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import quoted_col
from starmart.schemas import DATED_SOURCES, INPUT_TABLES, SOURCE_COLUMNS, to_ddl
from starmart.sources.jdbc import Database
from starmart.sources.literals import create_empty_df
from starmart.sources.scratch import materialize

# These sources only enrich other sources, so they can be excluded from a load.
OPTIONAL_SOURCES = ("payments", "reviews", "geolocation", "categories")
# The column that defines row order in a database staging table.
ROW_NUMBER = "etl_row_no"


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
        input_path(data_dir, table)
    )


class Sources:
    """The nine source DataFrames, keyed by name, each with its raw table's schema. Omitted sources are empty."""

    def __init__(
        self, spark: SparkSession, read_source: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._open = functools.cache(read_source)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the ``raw_*`` tables in a data directory lazily, on first access.

        Accessing a missing table raises an error. Use `without` to exclude it from the load.
        """
        return cls(spark, lambda name: read_input(spark, data_dir, f"raw_{name}"))

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: Database,
        extract_date: date,
        prefix: str = "",
    ) -> "Sources":
        """Read database staging tables, each named `prefix` plus the source name, as the extract for one date.

        Each is materialized once so that all load steps see the same snapshot. Columns are resolved by name, and
        missing ones are null. A table with a `ROW_NUMBER` column is read in parallel and retains that ordering.
        """

        def read_source(name: str) -> DataFrame:
            df = database.read(spark, f"{prefix}{name}")
            if ROW_NUMBER in df.columns:
                df = database.read(spark, f"{prefix}{name}", split_by=ROW_NUMBER)
            exprs = {column.lower(): quoted_col(column) for column in df.columns}
            exprs |= {
                "row_id": exprs.get(ROW_NUMBER, F.monotonically_increasing_id()),
                "extract_date": F.lit(extract_date),
            }
            schema = INPUT_TABLES[f"raw_{name}"].items()
            return df.select(
                *(
                    exprs.get(column, F.lit(None)).cast(dtype).alias(column)
                    for column, dtype in schema
                )
            )

        return cls.of(
            spark, {name: materialize(read_source(name)) for name in SOURCE_COLUMNS}
        )

    @classmethod
    def of(
        cls, spark: SparkSession, source_dfs: Mapping[str, DataFrame | None]
    ) -> "Sources":
        return cls(spark, source_dfs.get)

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name)
        return (
            create_empty_df(self.spark, INPUT_TABLES[f"raw_{name}"])
            if df is None
            else df
        )

    def without(self, *names: str) -> "Sources":
        return Sources(
            self.spark, lambda name: None if name in names else self._open(name)
        )

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._open(name),
        )

    def extract_dates(
        self,
        names: Iterable[str] = DATED_SOURCES,
        *,
        after: date = date.min,
        before: date = date.max,
    ) -> list[date]:
        """Return the named sources' distinct extract dates strictly between `after` and `before`, oldest first."""
        dates_df = functools.reduce(
            DataFrame.union, (self[name].select("extract_date") for name in names)
        )
        dates_df = dates_df.where(
            f"extract_date > DATE '{after}' AND extract_date < DATE '{before}'"
        )
        return sorted(row.extract_date for row in dates_df.distinct().collect())
