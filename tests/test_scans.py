"""Tests that loads scan their sources no more than necessary, including with null, duplicate or empty input."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.plans import loader
from starmart.plans.intake import Intake
from starmart.schemas import (
    AUDIT_LOG,
    DATED_SOURCES,
    DIM_CUSTOMER,
    FACT_ORDERS,
    REJECTED_LINES,
    PENDING_ITEMS,
)
from tests.building import FIRST_DAY, DataFolder, to_sorted_csv_lines

FIRST, SECOND, THIRD = (date(2018, 1, day) for day in (1, 2, 3))


class ReadCountingSources:
    """Wraps the dated sources with accumulators to count how many times each is scanned."""

    def __init__(self, sources):
        self._sizes = {name: sources[name].count() for name in DATED_SOURCES}
        self._read = {
            name: sources.spark.sparkContext.accumulator(0) for name in DATED_SOURCES
        }
        self.sources = sources.replacing(
            {name: sources[name].where(self._tick(name)) for name in DATED_SOURCES}
        )

    def _tick(self, name):
        rows_read = self._read[name]
        return F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()

    def passes(self, *names):
        return [self._read[name].value / self._sizes[name] for name in names]


@pytest.fixture
def shop(spark, tmp_path):
    return DataFolder(spark, tmp_path / "data").deliver(str(FIRST), **FIRST_DAY)


def test_incremental_load_scans_orders_payments_and_reviews_once(shop, warehouse):
    # Synthetic data: a resent item, a duplicate item, and items with no matching order or a null item ID.
    items = "o1,1,p1,s1,1,1 \n o2,2,p1,s1,2,1 \n o2,2,p1,s1,2,1 \n ,1,p1,s1,3,1 \n gone,1,p1,s1,4,1 \n o2,,p1,s1,5,1"
    shop.deliver(
        str(SECOND), order_items=items, payments="o2,boleto,1,4.00 \n ,boleto,1,9.00"
    )
    loader.load_extract(warehouse, shop.sources, FIRST)
    scan_counter = ReadCountingSources(shop.sources)
    loader.load_extract(warehouse, scan_counter.sources, SECOND, loader.FACT_STEPS)
    loader.load_extract(
        warehouse, shop.sources.without("payments", "reviews"), THIRD, loader.FACT_STEPS
    )

    inserted_df = warehouse.read_stored(FACT_ORDERS).where(F.col("load_date") > FIRST)
    assert (
        to_sorted_csv_lines(
            inserted_df, "order_id", "order_item_id", "payment_value", "review_score"
        )
        == ["o2,2,92.00,3"] * 2
    )
    pending_df = warehouse.read(PENDING_ITEMS).where(
        F.col("settled_through") == str(THIRD)
    )
    assert to_sorted_csv_lines(pending_df, "order_id", "order_item_id") == [
        ",1",
        "gone,1",
        "o2,",
        "o6,1",
    ]
    rejected_lines = to_sorted_csv_lines(
        warehouse.read(REJECTED_LINES), "customer_id", "reason"
    )
    assert rejected_lines == ["c2,null_item_id"] * 2 + ["c9,unknown_customer"] * 3
    audit_df = warehouse.read(AUDIT_LOG).where(F.col("table_name") == FACT_ORDERS.name)
    assert to_sorted_csv_lines(audit_df, "rows_inserted", "rows_skipped") == [
        "0,2",
        "2,2",
        "8,1",
    ]
    assert scan_counter.passes("orders", "payments", "reviews", "order_items") == [
        1,
        1,
        1,
        5,
    ]


def test_detects_extract_gap_from_date_list_without_scanning_sources(shop, warehouse):
    extract_dates = shop.deliver(str(THIRD), reviews="o1,1").sources.extract_dates()
    scan_counter = ReadCountingSources(shop.sources)
    loader.validate_no_extract_gap(
        warehouse, scan_counter.sources, FIRST, loader.STAR_STEPS, extract_dates
    )
    with pytest.raises(
        loader.SkippedExtractError, match=f"{FIRST} must be loaded before"
    ):
        loader.load_extract(
            warehouse, scan_counter.sources, THIRD, extract_dates=extract_dates
        )
    assert not any(scan_counter.passes(*DATED_SOURCES))


def test_merge_rerun_prepares_customers_once(shop, warehouse):
    # Synthetic data: two address changes in one day, a duplicate row, a null city and a null ID.
    shop.deliver(
        str(SECOND),
        customers="c1,1,a,SP \n c1,2,b,SP \n c4,3,,MG \n c4,3,,MG \n c3,99999,,SP \n ,4,d,RJ",
    )
    steps = {DIM_CUSTOMER: loader.STAR_STEPS[DIM_CUSTOMER]}
    loader.load_extract(warehouse, shop.sources, FIRST, steps)
    steps[DIM_CUSTOMER](warehouse, Intake.extracts(shop.sources, [SECOND]))
    scan_counter = ReadCountingSources(shop.sources)
    loader.load_extract(warehouse, scan_counter.sources, SECOND, steps)
    loader.load_extract(warehouse, shop.sources, THIRD, steps)

    assert to_sorted_csv_lines(
        warehouse.read(DIM_CUSTOMER),
        "customer_key",
        "customer_id",
        "customer_city",
        "is_current",
    ) == [
        "1,c1,sao paulo,False",
        "2,c2,rio de janeiro,True",
        "3,c3,,True",
        "4,c1,a,False",
        "5,c1,b,True",
        "6,c4,,True",
    ]
    audit_counts = to_sorted_csv_lines(
        warehouse.read(AUDIT_LOG), "rows_inserted", "rows_updated", "rows_skipped"
    )
    assert audit_counts == ["0,0,0", "1,2,1", "3,0,0"]
    assert scan_counter.passes("customers") == [4]
