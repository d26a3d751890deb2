"""Directory operations on the session's configured file system."""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# By default, a stream skips new files timestamped over a week before the newest one, which can affect moved files.
FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


class Folder:
    """A path on a Hadoop-compatible file system. This class never deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._hadoop("fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including scheme and authority."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def find(self, pattern: str = "*") -> list[str]:
        """Return relative paths matching a glob such as ``*/_SUCCESS``; empty if the directory doesn't exist."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        statuses = self._file_system.globStatus(
            self._hadoop("fs.Path")(f"{escaped_path}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses) or ()
        return ["/".join(path.toString().split("/")[-depth:]) for path in paths]

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file if it doesn't already exist."""
        self._file_system.createNewFile(self._path.suffix(f"/{name}"))

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `file_path` of each input file of `df`, including empty files that the scan skips."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Strip an empty URI authority to match the scan's `_metadata.file_path`.
    return DataFrame(paths_ds.toDF(), spark).selectExpr(
        "regexp_replace(value, '^([^:/]+):///', '$1:/') AS file_path"
    )


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 `digest` of the file at each `file_path`, reading in chunks to support any file size."""

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                file_system, path = pyarrow.fs.FileSystem.from_uri(
                    re.sub(r"^s3[an]:", "s3:", uri)
                )
                digest = hashlib.sha256()
                with file_system.open_input_stream(path, compression=None) as file:
                    while chunk := file.read(2**22):
                        digest.update(chunk)
                yield pa.record_batch(
                    {"file_path": [uri], "digest": [digest.hexdigest()]}
                )

    return files_df.select("file_path").mapInArrow(
        hash_files, "file_path string, digest string"
    )
