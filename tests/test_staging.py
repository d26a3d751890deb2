from datetime import date

import pyarrow.parquet as pq
import pytest
from starmart.jobs import streams
from tests import plain_csv
from tests.building import DataFolder
from tests.comparing import assert_same_rows

# Deliberately malformed synthetic files, added to the archived landing files.
EDGE_CASE_FILES = [
    (
        -7,
        "orders",
        "ORDER_ID,order_id,file_id,a.b `c`,\nX,o1,9,dotted,last\nonly\n1,2,3,4,5,\n",
    ),
    (
        900,
        "order_items",
        "price,order_item_id,order_id\nfree,1.5,o1\n1e2,+3,o1\n2.005,40000,o1\n",
    ),
    (901, "order_items", None),
    (
        902,
        "reviews",
        'review_comment_message,review_score\r\n"a\r\n\r\n""b""",4.5\r\n"NA",10',
    ),
    (903, "payments", "\N{BYTE ORDER MARK}"),
    (904, "../stray", "a,b\n1,2\n"),
]


@pytest.fixture(scope="module")
def archive(spark, small_dir, tmp_path_factory):
    folder = DataFolder(spark, tmp_path_factory.mktemp("archive"))
    edge_case_rows = [
        {
            "file_id": file_id,
            "source_name": source,
            "file_name": "same.csv",
            "content": content,
        }
        for file_id, source, content in EDGE_CASE_FILES
    ]
    folder.add_rows(
        "landing_files",
        pq.read_table(f"{small_dir}/landing_files.parquet").to_pylist()
        + edge_case_rows,
    )
    return folder.path


def iter_accepted_records(data_dir, source=None):
    for file_id, source_name, header, records in plain_csv.read_archived_files(
        data_dir, source
    ):
        for record_number, fields in records:
            if len(fields) <= len(header):
                yield file_id, record_number, source_name, header, fields


def get_values_by_column(data_dir):
    values_by_column = {
        (source, column): []
        for _, source, header, _ in plain_csv.read_archived_files(data_dir)
        for column in header
    }
    for _, _, source, header, fields in iter_accepted_records(data_dir):
        for column, value in plain_csv.values(header, fields).items():
            values_by_column[source, column].append(value)
    return values_by_column


def test_stream_stage_files(spark, archive):
    expected = [
        (file_id, *plain_csv.parse_record(source, header, fields).values())
        for file_id, _, source, header, fields in iter_accepted_records(
            archive, "order_items"
        )
        if not plain_csv.find_validation_error(source, header, fields)
    ]
    assert_same_rows(streams.stream_stage_files(spark, archive).collect(), expected)
