"""Tests that check models against brute force where results are deterministic, and held-out purchases otherwise."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from starmart.models.forecast import forecast_total
from starmart.operators.pairs import count_adjacent_cooccurrences
from tests.comparing import run_query


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_forecast_trend_is_robust_to_recent_spike():
    daily_totals = {day: 1000 if day >= -14 else 100 for day in range(-364, 0)}
    assert forecast_total(daily_totals, 14) == pytest.approx([100] * 14)


def test_forecast_uses_history_older_than_one_year():
    recent_totals = dict.fromkeys(range(-364, 0), 100)
    totals_with_old_mondays = recent_totals | dict.fromkeys(range(-728, -364, 7), 700)
    assert (
        forecast_total(totals_with_old_mondays, 7)[0]
        > forecast_total(recent_totals, 7)[0] + 1
    )


def test_adjacent_pair_count_is_linear_in_basket_size(spark):
    basket_items_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item", "id DIV 2 AS place"
    )
    assert count_adjacent_cooccurrences(basket_items_df).pairs.count() == 99_999


def get_purchases(data_dir, date_condition):
    products_by_customer = defaultdict(set)
    query = f"SELECT customer_id, product_id FROM facts WHERE purchase_date {date_condition}"
    for customer_id, product_id in run_query(data_dir, query):
        products_by_customer[customer_id].add(product_id)
    return products_by_customer


def collect_recommendations(df):
    recommendations_by_customer = defaultdict(list)
    for row in df.orderBy("position").collect():
        recommendations_by_customer[row.customer_id].append(row)
    return recommendations_by_customer
