"""Create small DataFrames from Python values without starting a Python worker."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import to_ddl


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from rows whose values follow the order of `columns`."""
    if not rows:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(columns)), to_ddl(columns)
    )
