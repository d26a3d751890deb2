import gzip
import random

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import parse
from starmart.sources.literals import create_literal_df
from tests import plain_csv

# Synthetic CSV files, some of them deliberately malformed.
FILES = {
    "plain.csv": "a,b\n1,2\n3,4\n",
    "no_final_break.csv": "a,b\r\n1,2\r\n\r\n3,",
    "byte_order_mark.csv": '\N{BYTE ORDER MARK}"a","b"\n\n\n1,2,3\n1\n,\n',
    "free_text.csv": 'id,text\r\n1,"line\r\n\r\nbreak, ""quote"" \\ \t\N{GRINNING FACE}"\r\n2,  spaced \n3,""\n""\n \n',
    "inch_marks.csv": 'id,text\n1,5" disk\n2,"a\nb"\n3,7" disk\n',
    "many_quotes.csv": 'id,text\n1,"' + '"",' * 20_000 + '"\n',
    "header_only.csv": "a,b",
    "empty.csv": "",
}


def generate_random_csv(rng):
    def generate_field():
        text = "".join(
            rng.choices(
                ["a", "é", ",", '"', "\n", "\r\n", " ", "\\"], k=rng.randrange(6)
            )
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.3 or set(text) & set(',"\n')
            else text
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.randrange(5)))
        + rng.choice(["\n", "\r\n"])
        for _ in range(40)
    ]
    return "x,y,z\n" + "".join(lines)


@pytest.fixture
def files(tmp_path):
    rng = random.Random(3)
    contents = FILES | {
        f"random_{index}.csv": generate_random_csv(rng) for index in range(5)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(FILES["free_text.csv"].encode())
    )
    return contents | {"packed.csv.gz": FILES["free_text.csv"]}


def read_csv_records(folder, predicate=None):
    records_df = folder.records(F.lit(True) if predicate is None else predicate)
    return sorted(
        map(
            tuple,
            records_df.select("file_name", "record_no", "header", "fields").collect(),
        )
    )


def get_expected_records(files):
    records_by_file = {
        name: plain_csv.records(content) for name, content in files.items()
    }
    return sorted(
        (name, record_no, rows[0], row)
        for name, rows in records_by_file.items()
        for record_no, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    "data_type", ["smallint", "bigint", "double", "decimal(10,2)", "timestamp_ntz"]
)
def test_parses_values_strictly(spark, data_type):
    raw_values = [
        *(
            "0",
            "-0",
            "+7",
            "007",
            "32767",
            "32768",
            "-32768",
            "9223372036854775807",
            "9223372036854775808",
            "0" * 60,
        ),
        *(
            "4.5",
            "5.",
            ".5",
            ".",
            "1.005",
            "-1.005",
            "99999999.994",
            "99999999.995",
            "1e2",
            "1E+2",
            "1e",
            "0e99",
        ),
        *(
            "1e400",
            "1e-999999",
            " 1",
            "1 ",
            "1\n",
            "1f",
            "1d",
            "0x10",
            "Infinity",
            "1,5",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ),
        *(
            "2018-03-14 08:05:00",
            "2018-02-30 00:00:00",
            "2018-03-14",
            "2018-03-14T08:05:00",
            "2018-3-14 08:05:00",
        ),
        *(
            "2018-03-14 24:00:00",
            "2018-03-14 08:05:60",
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
            "2018",
        ),
    ]
    df = create_literal_df(spark, [[text] for text in raw_values], {"text": "string"})
    parsed = dict(df.select("text", parse(F.col("text"), data_type)).collect())
    assert parsed == {
        text: plain_csv.parse_value(text, data_type) for text in raw_values
    }
