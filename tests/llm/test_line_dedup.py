from collections import Counter

import duckdb

from starmart.llm import queries
from starmart.llm.cross_checks import LINE_DEDUP_SQL
from starmart.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import to_multiset, create_df, with_conflicting_columns

FOOTER = "all rights are reserved"
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(LINE_DEDUP_SQL).fetchall()
    assert to_multiset(queries.line_dedup(spark, small_dir)) == Counter(expected)
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_line_dedup_matches_hand_computed_results(spark):
    min_length_line = "é" * 20
    too_short_line = "😀" * 19
    two_doc_line = "held by two documents only"
    docs = [
        (
            1,
            f" \t{FOOTER.upper()}\r\n\n{FOOTER}\n{two_doc_line}\n{two_doc_line}\n{too_short_line}\n",
        ),
        (2, f"{FOOTER}\n{min_length_line}"),
        (
            3,
            f"{min_length_line}\n{min_length_line.upper()}\n{too_short_line}\n\N{NO-BREAK SPACE}{FOOTER}",
        ),
        (4, f"{FOOTER}\n{two_doc_line}\n{FOOTER}\n{min_length_line}\n{too_short_line}"),
    ]
    assert sorted(
        to_multiset(drop_repeated_lines(create_df(spark, docs)), *RESULT_COLUMNS)
    ) == [
        (1, 7, 2, f"\n{two_doc_line}\n{two_doc_line}\n{too_short_line}\n"),
        (2, 2, 2, ""),
        (3, 4, 1, docs[2][1].removeprefix(f"{min_length_line}\n")),
        (4, 5, 0, docs[3][1]),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"x\n{FOOTER}"),
        (3, FOOTER),
        (3, FOOTER),
        (3, "y\nz"),
        (5, FOOTER),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "n_lines", "positions")
    cleaned_df = drop_repeated_lines(docs)
    assert to_multiset(cleaned_df, *RESULT_COLUMNS) == Counter(
        [
            (1, 1, 0, ""),
            (2, 1, 0, ""),
            (None, 2, 1, "x"),
            *[(3, 1, 1, "")] * 2,
            (3, 2, 0, "y\nz"),
            (5, 1, 0, FOOTER),
        ]
    )
    assert sorted(cleaned_df.columns) == sorted(
        [*docs.columns, "n_dropped", "kept_text"]
    )


def test_removes_only_repeated_lines_from_long_document(spark):
    unique_lines = [f"line {number}" for number in range(100_000)]
    docs = create_df(
        spark, [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER), (3, FOOTER)]
    )
    assert drop_repeated_lines(docs).where("doc_id = 1").select("kept_text").first()[
        0
    ] == "\n".join(unique_lines)


def test_empty_input(spark):
    assert drop_repeated_lines(create_df(spark, [])).collect() == []
