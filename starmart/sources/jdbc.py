"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options`, such as the user and password, are passed to Spark's JDBC source."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_call: int = 5000

    @classmethod
    def in_process(cls) -> "Database":
        """Return a new, empty in-memory Derby database. It can only be used in local mode."""
        return cls(f"jdbc:derby:memory:starmart_{uuid.uuid4().hex};create=true")

    @property
    def unsized_text(self) -> str:
        """The SQL type for strings of unbounded length."""
        return "CLOB" if self._is_derby else "TEXT"

    @property
    def max_varchar(self) -> int:
        """The maximum ``VARCHAR`` length. PostgreSQL's limit is assumed for any database other than Derby."""
        return 32_672 if self._is_derby else 10_485_760

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator["Connection"]:
        """Open a connection using the same drivers and options as Spark's JDBC source."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        settings = spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": "unused", **self.options}
        )
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(settings)
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield Connection(self, connection)
        finally:
            connection.close()

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's data and schema."""
        self._write(df, table, "overwrite")

    def has(self, spark: SparkSession, table: str) -> bool:
        try:
            self.read(spark, table)
        except (AnalysisException, Py4JJavaError):
            return False
        return True

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, resolving columns by name."""
        self._write(df, table, "append")

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table. For a parallel read, set `split_by` to an evenly distributed integer column."""
        reader = spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=self.rows_per_call
        )
        reader = reader.option("preferTimestampNTZ", True).options(**self.options)
        if split_by:
            lower, upper = reader.load().agg(F.min(split_by), F.max(split_by)).first()
            if lower is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.max_connections,
                )
        return reader.load()

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            batchsize=self.rows_per_call,
            numPartitions=self.max_connections,
        )
        writer.options(**self.options).mode(mode).save()


class Connection:
    """Runs SQL that Spark's JDBC source can't issue. It executes in the database without transferring table data."""

    def __init__(self, database: Database, connection: JavaObject):
        self._database = database
        self._connection = connection

    def execute(self, *statements: str) -> list[int]:
        """Execute the statements in a single transaction and return the affected row count for each."""
        self._connection.setAutoCommit(False)
        try:
            with closing(self._connection.createStatement()) as jdbc_statement:
                row_counts = [
                    jdbc_statement.executeLargeUpdate(sql) for sql in statements
                ]
            self._connection.commit()
            return row_counts
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def first(self, query: str) -> list:
        """Return the values of a query's first row. The query must return at least one row."""
        with closing(self._connection.createStatement()) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def fit_texts(
        self, table: str, required_lengths: Mapping[str, int]
    ) -> dict[str, str]:
        """Widen string columns as needed to fit `required_lengths`, and return each column's resulting SQL type."""
        types = {}
        for name, length in required_lengths.items():
            current_size = self._size_of(table, name)
            fits_varchar = max(current_size, length) <= self._database.max_varchar
            types[name] = (
                f"VARCHAR({max(current_size, length)})"
                if fits_varchar
                else self._database.unsized_text
            )
            if length > current_size and fits_varchar:
                self.execute(
                    f'ALTER TABLE {table} ALTER COLUMN "{name}" SET DATA TYPE {types[name]}'
                )
            elif length > current_size:
                raise ValueError(
                    f"{table}.{name} must be made {types[name]} to take a text of {length} characters"
                )
        return types

    def _size_of(self, table: str, column: str) -> int:
        with closing(
            self._connection.prepareStatement(f'SELECT "{column}" FROM {table}')
        ) as jdbc_statement:
            return jdbc_statement.getMetaData().getPrecision(1)
