"""Materialize intermediate results to scratch storage that survives executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local_mode, get_parquet_codec
from starmart.sources.files import Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/starmart-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="starmart-")


class _ManagedScratchFolder(Folder):
    """A scratch directory with a generated unique path, which makes it safe for the library to delete."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "rows")
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


_scoped_scratch_folders: ContextVar[list[_ManagedScratchFolder]] = ContextVar(
    "made_in_block"
)


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write `rows` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint. It also enables column pruning and gives the planner accurate
    size statistics for broadcast decisions. Set `dense` to use the same compression codec as stored tables.
    """
    folder = _ManagedScratchFolder(rows.sparkSession)
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.parquet(
        folder.path, compression=get_parquet_codec(rows.sparkSession) if dense else None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """On exit, delete the scratch data that `materialize` wrote within the block or decorated function."""
    scratch_folders: list[_ManagedScratchFolder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by `build_df` and delete the intermediate results written to build it."""
    with freeing_intermediates():
        materialized_df = materialize(build_df())
        result_folder = _scoped_scratch_folders.get().pop()
    _scoped_scratch_folders.get([]).append(result_folder)
    return materialized_df
