"""The input to one loader run: the sources and the batches that their rows belong to."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch, assign_single_batch, assign_daily_batches
from starmart.sources.extracts import Sources


@dataclass(frozen=True)
class Intake:
    """Loader input: either all rows as one batch (a full load) or one batch per extract. `batches` are oldest first."""

    sources: Sources
    batches: tuple[Batch, ...]
    by_extract: bool

    @classmethod
    def whole(cls, sources: Sources, batch: Batch) -> "Intake":
        return cls(sources, (batch,), by_extract=False)

    @classmethod
    def extracts(
        cls, sources: Sources, dates: Iterable[date] | None = None
    ) -> "Intake":
        """Create an intake for all extracts, or for the given dates, which must not skip any extract in their range."""
        dates = sources.extract_dates() if dates is None else sorted(set(dates))
        return cls(sources, tuple(map(Batch.of_extract, dates)), by_extract=True)

    @property
    def batch_ids(self) -> list[str]:
        return [batch.id for batch in self.batches]

    @property
    def load_dates(self) -> list[date]:
        return [batch.load_date for batch in self.batches]

    def excluding(self, batch_ids: set[str]) -> "Intake":
        return replace(
            self,
            batches=tuple(batch for batch in self.batches if batch.id not in batch_ids),
        )

    def in_parts(self, size: int) -> list["Intake"]:
        """Split into consecutive intakes of at most `size` batches."""
        return [
            replace(self, batches=self.batches[start : start + size])
            for start in range(0, len(self.batches), size)
        ]

    def of_these_batches(self, df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("extract_date").isin(self.load_dates))
            if self.by_extract
            else df
        )

    def new_rows(self, source: str) -> DataFrame:
        """Return the source rows in these batches, with their lineage columns, `load_date` and `position`."""
        df = self.of_these_batches(self.sources[source])
        return (
            assign_daily_batches(df)
            if self.by_extract
            else assign_single_batch(df, self.batches[0])
        )

    def rows_so_far(self, source: str) -> DataFrame:
        """Return all source rows up to and including the last of these batches."""
        df = self.sources[source]
        return (
            df.where(F.col("extract_date") <= self.load_dates[-1])
            if self.by_extract
            else df
        )
