"""ETL batches, the unit of loading, audit logging, reruns and rollback."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Batch:
    """A load identified by its timestamp. The caller supplies the timestamp so that reruns are deterministic."""

    loaded_at: datetime

    @classmethod
    def of_extract(cls, extract_date: date) -> "Batch":
        """Return the daily batch for an extract, timestamped at midnight on its extract date."""
        return cls(datetime.combine(extract_date, time.min))

    @property
    def id(self) -> str:
        """The batch id, such as ``batch_20250115_0900``. A warehouse accepts only one batch per minute."""
        return f"batch_{self.loaded_at.year:04d}{self.loaded_at:%m%d_%H%M}"

    @property
    def load_date(self) -> date:
        return self.loaded_at.date()

    @property
    def load_time(self) -> Column:
        """The load time as a `timestamp_ntz` literal, independent of time zone settings."""
        return F.lit(self.loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this batch's lineage columns, `etl_batch_id` and `etl_loaded_at`."""
        return df.withColumns(
            {"etl_batch_id": F.lit(self.id), "etl_loaded_at": self.load_time}
        )


def assign_daily_batches(df: DataFrame, date_col: str = "extract_date") -> DataFrame:
    """Assign each source row to the daily batch for the extract date in `date_col`.

    Adds the lineage columns, `load_date` and, if the source has a `row_id`, `position` for ordering rows
    within the batch.
    """
    return df.selectExpr(
        "*",
        f"concat('batch_', replace(CAST({date_col} AS string), '-'), '_0000') AS etl_batch_id",
        f"CAST({date_col} AS timestamp_ntz) AS etl_loaded_at",
        f"{date_col} AS load_date",
        *(["row_id AS position"] if "row_id" in df.columns else []),
    )


def assign_single_batch(df: DataFrame, batch: Batch) -> DataFrame:
    """Assign rows from any number of extracts to one batch, adding the same columns as `assign_daily_batches`."""
    position = (
        {"position": F.struct("extract_date", "row_id")}
        if "row_id" in df.columns
        else {}
    )
    return batch.stamp(df).withColumns(
        {"load_date": F.lit(batch.load_date), **position}
    )
