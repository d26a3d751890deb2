"""Track the current run's table writes, which are the only stored data it is allowed to delete."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from starmart.sources.files import Folder


class _TrackedWrite(Folder):
    def free(self) -> int:
        size_bytes = self._file_system.getContentSummary(self._path).getLength()
        self._file_system.delete(self._path, True)
        return size_bytes


_run_write_folders: ContextVar[set[str]] = ContextVar("made_in_run")


@contextmanager
def tracking_writes() -> Iterator[None]:
    """Track the output directories registered in a block or decorated function, so that it can `free` them."""
    token = _run_write_folders.set(set())
    try:
        yield
    finally:
        _run_write_folders.reset(token)


def register_write(path: str) -> None:
    """Register an output directory with the current run. Tables call this with a new path before creating it."""
    _run_write_folders.get(set()).add(path)


def free(spark: SparkSession, path: str) -> int | None:
    """Delete a write from this run, or one of its partitions, and return the bytes freed. Otherwise return None."""
    tracked_paths = _run_write_folders.get(set())
    return (
        _TrackedWrite(spark, path).free()
        if path in tracked_paths or path.rpartition("/")[0] in tracked_paths
        else None
    )
