import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.sources.jdbc import Database
from starmart.sources.literals import create_literal_df
from starmart.sources.scratch import new_scratch_path
from starmart.sources.table import Table
from tests.building import to_sorted_csv_lines

COLUMNS = {"n": "int", "kind": "string", "batch": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), COLUMNS, "batch")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, COLUMNS)


def test_table_can_be_overwritten_from_its_own_data(table, rows):
    table.replace(rows((1, "x", "b1")))
    original_df = table.read()
    table.replace(original_df.withColumn("n", F.col("n") + 1))
    assert to_sorted_csv_lines(table.read()) == ["2,x,b1"]
    assert to_sorted_csv_lines(original_df) == ["1,x,b1"]
    assert [path.rpartition("/")[2] for path in table.superseded()] == [
        "write=000001-whole"
    ]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "x", "b1")))
    with pytest.raises(PySparkException):
        table.replace_partitions(
            table.read().withColumn("n", F.expr("int(kind)")), ["b1"]
        )
    assert to_sorted_csv_lines(table.read()) == ["1,x,b1"]
    table.replace_partitions(rows((2, "y", "b2")))
    assert to_sorted_csv_lines(table.read()) == ["1,x,b1", "2,y,b2"]


def test_overwrites_and_clears_partitions_regardless_of_layout(table, rows):
    table.replace(
        rows((1, "x", "b1"), (2, "y", "b2"), (3, "y", None)), folders_by=["kind"]
    )
    table.replace_partitions(rows((4, "x", "b2"), (5, "x", "b3")))
    table.replace_partitions(rows((6, "x", "b3")))
    table.clear_partitions(["b1"])
    assert to_sorted_csv_lines(table.read()) == ["3,y,", "4,x,b2", "6,x,b3"]
    assert table.superseded() == [f"{table.path}/write=000002-partitions/batch=b3"]


def test_latest_write_takes_precedence_regardless_of_partition_column(table, rows):
    table.replace_partitions(rows((1, "x", "b1"), (2, "y", "b1"), (3, "x", "b2")))
    table.replace_partitions(rows((4, "x", "b1"), (5, "x", "b2")), by="kind")
    table.replace_partitions(rows((6, "x", "b3")))
    table.clear_partitions(["b2"])
    assert to_sorted_csv_lines(table.read()) == ["2,y,b1", "4,x,b1", "6,x,b3"]


def test_excluded_rows_are_returned_and_not_added_to_table(table, rows):
    odd_row_expr = F.expr("IF(n % 2 = 1, struct(n, batch), NULL)")
    excluded_df = table.replace_partitions_except(
        rows((1, "x", "b1"), (2, "y", "b1")), ["b1"], odd_row_expr
    )
    assert (to_sorted_csv_lines(table.read()), to_sorted_csv_lines(excluded_df)) == (
        ["2,y,b1"],
        ["1,b1"],
    )


def test_writes_commit_when_success_markers_are_disabled(table, rows, configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    table.replace(rows((1, "x", "b1")))
    table.replace_partitions(rows((2, "y", "b2")))
    assert to_sorted_csv_lines(table.read()) == ["1,x,b1", "2,y,b2"]


def test_draft_is_visible_only_after_publish(table, rows):
    table.replace(rows((1, "x", "b1")))
    draft = table.draft(rows((2, "y", "b2")), folders_by=["kind"])
    assert (to_sorted_csv_lines(table.read()), to_sorted_csv_lines(draft.rows)) == (
        ["1,x,b1"],
        ["2,y,b2"],
    )
    draft.publish()
    assert to_sorted_csv_lines(table.read()) == ["2,y,b2"]


def test_rejects_path_traversal_in_partition_value(table):
    with pytest.raises(ValueError):
        table.clear_partitions(["../other"])


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_database_round_trip(spark, rows):
    database = Database("jdbc:derby:memory:round_trip;create=true", max_connections=3)
    initial_rows = [
        (1, "", "b1"),
        (2, None, " padded "),
        (3, "\N{GRINNING FACE}" * 40_000, "b1"),
    ]
    for _ in range(2):
        database.replace(rows(*initial_rows), "copy")
        database.append(rows((4, "x", "b2")).select("batch", "n", "kind"), "copy")
    assert sorted(map(tuple, database.read(spark, "copy", split_by="n").collect())) == [
        *initial_rows,
        (4, "x", "b2"),
    ]
