"""Tests that compare SCD Type 2 history with a row-by-row reference implementation."""

import hashlib
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.batch import Batch, assign_daily_batches
from starmart.operators.history import (
    Scd2Spec,
    expire_replaced_versions,
    build_new_versions,
    roll_back_versions,
)
from starmart.quality.stored import find_scd2_violations
from starmart.schemas import OPEN_END_DATE
from starmart.sources.literals import create_literal_df
from starmart.sources.scratch import materialize
from tests.building import to_sorted_csv_lines
from tests.comparing import assert_same_rows

TRACKING = Scd2Spec("id", ("city", "state"))
DAYS = [date(2020, 1, 1), date(2020, 1, 2), date(2020, 3, 1)]
INPUT_SCHEMA = {
    "row_id": "int",
    "extract_date": "date",
    "id": "string",
    "city": "string",
    "state": "string",
}
RESULT_COLUMNS = (
    "id",
    "version_no",
    "row_id",
    "row_hash",
    "effective_date",
    "expiry_date",
    "is_current",
)

# The first two addresses concatenate to the same string, so they share a row hash and are treated as equal.
ADDRESSES = [("aSP", None), ("a", "SP"), ("b", "SP"), (None, None)]
changes_strategy = st.lists(
    st.tuples(
        st.sampled_from(DAYS),
        st.sampled_from([*"abcdef", None]),
        st.sampled_from(ADDRESSES),
    ),
    min_size=25,
)


def build_expected_versions(rows):
    versions, current_by_key = [], {}
    for row_id, extract_date, business_key, city, state in sorted(
        rows, key=lambda row: (row[1], row[0])
    ):
        row_hash = hashlib.md5(f"{city or ''}{state or ''}".encode()).hexdigest()
        previous = current_by_key.get(business_key)
        if business_key is None or (previous and previous[3] == row_hash):
            continue
        if previous:
            previous[5:] = [extract_date - timedelta(days=1), False]
        current_by_key[business_key] = [
            business_key,
            previous[1] + 1 if previous else 1,
            row_id,
            row_hash,
            extract_date,
            OPEN_END_DATE,
            True,
        ]
        versions.append(current_by_key[business_key])
    return versions


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(changes_strategy)
def test_scd2_merge_and_rollback_match_reference_implementation(spark, changes):
    rows = [
        (row_id, extract_date, business_key, *address)
        for row_id, (extract_date, business_key, address) in enumerate(changes)
    ]
    incoming_df = assign_daily_batches(create_literal_df(spark, rows, INPUT_SCHEMA))
    existing_df = materialize(
        build_new_versions(incoming_df.where(f"load_date = '{DAYS[0]}'"), TRACKING)
    )
    new_versions_df = materialize(
        build_new_versions(
            incoming_df.where(f"load_date > '{DAYS[0]}'"), TRACKING, existing_df
        )
    )
    merged_df = expire_replaced_versions(
        existing_df, new_versions_df, TRACKING.member
    ).union(new_versions_df)
    assert_same_rows(
        merged_df.select(*RESULT_COLUMNS).collect(), build_expected_versions(rows)
    )

    rolled_back_df = roll_back_versions(merged_df, [Batch.of_extract(DAYS[-1]).id])
    assert_same_rows(
        rolled_back_df.select(*RESULT_COLUMNS).collect(),
        build_expected_versions([row for row in rows if row[1] < DAYS[-1]]),
    )


def test_detects_scd2_violations(spark):
    # Histories with deliberate violations. The numbers are days of January 2020; 0 stands for OPEN_END_DATE.
    histories = {
        "sound": [(1, 4, False), (5, 0, True)],
        "gap": [(1, 4, False), (8, 0, True)],
        "hollow": [(5, 4, False)],
        "nested": [
            (1, 20, False),
            (2, 3, False),
            (3, 3, False),
            (9, 0, True),
            (9, 0, True),
        ],
    }
    rows = [
        (
            business_key,
            date(2020, 1, start_day),
            date(2020, 1, end_day) if end_day else OPEN_END_DATE,
            is_current,
        )
        for business_key, versions in histories.items()
        for start_day, end_day, is_current in versions
    ]
    schema = {
        "id": "string",
        "effective_date": "date",
        "expiry_date": "date",
        "is_current": "boolean",
    }
    violations_df = find_scd2_violations(create_literal_df(spark, rows, schema), "id")
    assert to_sorted_csv_lines(violations_df) == [
        "gap,1,0,3,0",
        "hollow,0,1,0,0",
        "nested,2,0,0,6",
    ]
