"""A versioned Parquet table that supports writes during reads.

Spark's overwrite mode deletes before it writes: a job can't read the table that it overwrites, and a failed job
loses the data. Here every write goes to a new numbered directory, which is committed once Spark has written its
``_SUCCESS`` marker::

    fact_orders/write=000001-whole/purchase_month=2018-01-01/...
    fact_orders/write=000002-partitions/etl_batch_id=batch_20190101_0000/...

Files are never deleted; `Table.superseded` and `Table.unfinished` list the directories that may be cleaned up.
Concurrent writers are not supported.
"""

import functools
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import to_ddl
from starmart.session import get_parquet_codec
from starmart.sources.files import Folder
from starmart.sources.literals import create_empty_df
from starmart.sources.own_writes import register_write

_EMPTY = "empty"
_WHOLE = "whole"
_APPENDED = "appended"
_PARTITIONS = "partitions"
# Internal columns used to write side-output rows alongside the table's own rows.
RESERVED_COLUMNS = _ASIDE, _IS_ASIDE = "_set_aside", "_is_set_aside"
_WRITE_FOLDER = re.compile(r"write=(\d+)-(\w+)")
_PARTITION_VALUE = re.compile(r"[A-Za-z0-9_.-]+")


class _Write(NamedTuple):
    number: int
    kind: str
    name: str


def _create_writer(df: DataFrame, mark_success: bool = True) -> DataFrameWriter:
    """Create a writer that sets the ``_SUCCESS`` marker option explicitly, since a cluster may have disabled it."""
    writer = df.write.option("compression", get_parquet_codec(df.sparkSession))
    return writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    )


def _read_side_output(routed_df: DataFrame, folder: str) -> DataFrame:
    return (
        routed_df.sparkSession.read.schema(routed_df.select(_ASIDE).schema)
        .parquet(folder)
        .select(f"{_ASIDE}.*")
    )


def _parse_write_number(folder: str) -> int:
    return int(_WRITE_FOLDER.match(folder)[1])


def _is_partition_current(column: str, folders: Mapping[str, str]) -> Column:
    """Return a predicate that is true unless a later write has overwritten the row's `column` partition."""
    value_sql = f"CAST({column} AS string)"
    values_sql = ", ".join(map(repr, folders))
    map_entries = ", ".join(
        f"{value!r}, {_parse_write_number(folder)}" for value, folder in folders.items()
    )
    return F.expr(
        f"IF({value_sql} IN ({values_sql}), int(substring_index(write, '-', 1)) > map({map_entries})[{value_sql}], true)"
    )


class Table:
    """A versioned Parquet table stored at `path`.

    If `columns` is omitted, the schema is inferred from the latest `replace`. For incremental writes, use
    `replace_partitions` if the table has a `partition_column`, and `append` otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str] | None = None,
        partition_column: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.partition_column = partition_column
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        return bool(self._live_writes())

    def create(self, columns: Mapping[str, str]) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            _create_writer(create_empty_df(self.spark, columns)).parquet(
                self._next_folder(_EMPTY)
            )

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        writes = self._live_writes()
        partitions = self._partition_folders(writes)
        folders_by_column = {
            column: list(folders.values()) for column, folders in partitions.items()
        }
        folders_by_column[None] = [
            write.name for write in writes if write.kind in (_WHOLE, _APPENDED)
        ]
        scans = [
            self._scan(
                folders,
                [
                    _is_partition_current(column, partitions[column])
                    for column in partitions
                    if column != scan_column
                ],
            )
            for scan_column, folders in folders_by_column.items()
            if folders
        ]
        return (
            functools.reduce(DataFrame.unionByName, scans) if scans else self._scan([])
        )

    def latest_writes(self) -> Iterator[DataFrame]:
        """Yield the current rows of each overwrite by the partition column, newest first, then the full table."""
        folders = self._partition_folders(self._live_writes()).get(
            self.partition_column, {}
        )
        for _, write_folders in itertools.groupby(
            sorted(folders.values(), key=_parse_write_number, reverse=True),
            _parse_write_number,
        ):
            yield self._scan(list(write_folders))
        yield self.read()

    def partitions(self) -> list[str]:
        """List the partitions overwritten or cleared since the last full overwrite."""
        return list(
            self._partition_folders(self._live_writes()).get(self.partition_column, ())
        )

    def file_columns(self) -> list[str]:
        """List the columns in the Parquet files, which may differ from the declared schema."""
        return (
            self.spark.read.option("recursiveFileLookup", True)
            .parquet(*self.live_folders())
            .drop(_ASIDE)
            .columns
        )

    def replace(self, df: DataFrame, folders_by: Sequence[str] = ()) -> None:
        """Overwrite the entire table with `df`."""
        _create_writer(df).partitionBy(*folders_by).parquet(self._next_folder(_WHOLE))

    def replace_except(
        self, df: DataFrame, side_output: Column, *table_columns: Column | str
    ) -> DataFrame:
        """Like `replace_partitions_except`, but fully overwrite a table with no declared schema using `table_columns`.

        `df` must have at least one row, even if only a side-output row, or there is no file to infer the schema from.
        """
        routed_df = df.select(*table_columns, side_output.alias(_ASIDE)).withColumn(
            _IS_ASIDE, F.isnotnull(_ASIDE)
        )
        folder = self._next_folder(_WHOLE)
        Folder(self.spark, f"{folder}/{_IS_ASIDE}=true").create()
        _create_writer(routed_df).mode("append").partitionBy(_IS_ASIDE).parquet(folder)
        return _read_side_output(routed_df, f"{folder}/{_IS_ASIDE}=true")

    def append(self, df: DataFrame) -> None:
        if self.partition_column:
            raise ValueError(f"{self.path} is partitioned; use replace_partitions")
        _create_writer(df).parquet(self._next_folder(_APPENDED))

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object] = (), by: str | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any in `values` that receive no rows.

        The write is idempotent, so a batch can safely be replayed. Pass `by` to overwrite by a column other than
        the table's partition column.
        """
        self._write_partitions(df, values, by or self.partition_column)

    def replace_partitions_except(
        self,
        df: DataFrame,
        values: Iterable[object],
        side_output: Column,
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like `replace_partitions`, but exclude rows with a non-null `side_output` struct from the table.

        The same job writes those structs to a directory that readers skip, and a DataFrame over it is returned. This
        produces both outputs in a single pass over the input and writes the table's rows only once.
        """
        partition = F.when(F.isnull(_ASIDE), F.col(self.partition_column)).otherwise(
            _ASIDE
        )
        routed_df = df.select(*self.columns, side_output.alias(_ASIDE)).withColumn(
            self.partition_column, partition
        )
        sorted_df = routed_df.sortWithinPartitions(self.partition_column, *sorted_by)
        folder = self._write_partitions(
            sorted_df, [*values, _ASIDE], self.partition_column
        )
        return _read_side_output(
            routed_df, f"{folder}/{self.partition_column}={_ASIDE}"
        )

    def clear_partitions(self, values: Iterable[object]) -> None:
        """Remove partitions from the table without reading or rewriting the others."""
        self.replace_partitions(create_empty_df(self.spark, self.columns), values)

    def draft(self, df: DataFrame, folders_by: Sequence[str] = ()) -> "Draft":
        """Stage a full overwrite that is not visible to readers until it is published."""
        folder = self._next_folder(_WHOLE)
        _create_writer(df, mark_success=False).partitionBy(*folders_by).parquet(folder)
        return Draft(
            self._scan([folder.rpartition("/")[2]]), Folder(self.spark, folder)
        )

    def live_folders(self) -> list[str]:
        """List the write directories in the current snapshot, newest first."""
        return [f"{self.path}/{write.name}" for write in self._live_writes()]

    def superseded(self) -> list[str]:
        """List directories unused by new readers: writes before the last full overwrite, and overwritten partitions."""
        live_writes = self._live_writes()
        min_live_number = min((write.number for write in live_writes), default=0)
        stale_folders = [
            write.name for write in self._writes() if write.number < min_live_number
        ]
        active_folders = {
            folder
            for folders in self._partition_folders(live_writes).values()
            for folder in folders.values()
        }
        return [
            f"{self.path}/{folder}"
            for folder in stale_folders + self._all_partition_folders(live_writes)
            if folder not in active_folders
        ]

    def unfinished(self) -> list[str]:
        """List the directories of uncommitted writes: failed, in progress, or staged but not published."""
        committed_writes = set(self._writes("write=*/_SUCCESS"))
        return [
            f"{self.path}/{write.name}"
            for write in self._writes()
            if write not in committed_writes
        ]

    def _writes(self, pattern: str = "write=*") -> list[_Write]:
        matches = filter(None, map(_WRITE_FOLDER.match, self._folder.find(pattern)))
        return sorted(
            (_Write(int(match[1]), match[2], match[0]) for match in matches),
            reverse=True,
        )

    def _live_writes(self) -> list[_Write]:
        live_writes = []
        for write in self._writes("write=*/_SUCCESS"):
            live_writes.append(write)
            if write.kind in (_WHOLE, _EMPTY):
                break
        return live_writes

    def _write_partitions(
        self, df: DataFrame, values: Iterable[object], column: str
    ) -> str:
        folder = self._next_folder(_PARTITIONS)
        for value in map(str, values):
            if not _PARTITION_VALUE.fullmatch(value):
                raise ValueError(f"{value!r} can't name a partition")
            Folder(self.spark, f"{folder}/{column}={value}").create()
        _create_writer(df).mode("append").partitionBy(column).parquet(folder)
        return folder

    def _partition_folders(self, writes: Iterable[_Write]) -> dict[str, dict[str, str]]:
        """Return the latest directory of each individually overwritten partition, keyed by column and then value."""
        latest_folders = {}
        for folder in self._all_partition_folders(writes):
            column, _, value = folder.partition("/")[2].partition("=")
            if value != _ASIDE:
                latest_folders.setdefault(column, {})[value] = folder
        return latest_folders

    def _all_partition_folders(self, writes: Iterable[_Write]) -> list[str]:
        """List the partition-overwrite directories of `writes`, relative to the table path, oldest first."""
        write_names = {write.name for write in writes if write.kind == _PARTITIONS}
        paths = self._folder.find(f"write=*-{_PARTITIONS}/*=*") if write_names else []
        return sorted(
            (path for path in paths if path.partition("/")[0] in write_names),
            key=_parse_write_number,
        )

    def _next_folder(self, kind: str) -> str:
        write_number = max((write.number for write in self._writes()), default=0) + 1
        folder = f"{self.path}/write={write_number:06d}-{kind}"
        register_write(folder)
        return folder

    def _scan(
        self, folders: Sequence[str], conditions: Iterable[Column] = ()
    ) -> DataFrame:
        if not folders:
            if self.columns is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return create_empty_df(self.spark, self.columns)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if self.columns is None:
            df = self.spark.read.parquet(*paths)
            return (
                df.where(f"{_IS_ASIDE} = 'false'").drop(*RESERVED_COLUMNS)
                if _IS_ASIDE in df.columns
                else df
            )
        df = (
            self.spark.read.schema(to_ddl(self.columns))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        for condition in conditions:
            df = df.where(condition)
        return df.selectExpr(*self.columns)


class Draft(NamedTuple):
    """A staged table overwrite that has been written but not yet published."""

    rows: DataFrame
    folder: Folder

    def publish(self) -> None:
        self.folder.add_marker("_SUCCESS")
