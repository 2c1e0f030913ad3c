"""Small rows built by the tests, odd ones included, for reports without SQL."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from shoplens.operators import features


@pytest.mark.parametrize("n_active,n_churned,expected", [
    (7, 3, {0: 1, 1: 1}),   # ceil(0.2*10)=2; remainders 0.4 and 0.6 give the spare row to class 1
    (5, 5, {0: 1, 1: 1}),   # exact shares of 1.0 each, nothing left to hand out
    (1, 0, {0: 1}),         # a single buyer still yields ceil(0.2) = 1 test row
    (4, 1, {0: 1, 1: 0}),   # ceil(0.2*5)=1; shares 0.8 and 0.2 give it to class 0
    (1, 1, {0: 1, 1: 0}),   # ceil(0.4)=1; equal remainders of 0.5: the lower label wins the tie
])
def test_split_quotas_on_tiny_classes(spark, n_active, n_churned, expected):
    rows = [(i, 0) for i in range(n_active)] + [(100 + i, 1) for i in range(n_churned)]
    df = spark.createDataFrame(rows, "customer_id long, churned int")
    out = features.stratified_split(df).collect()
    got = Counter(r.churned for r in out if r.split == "test")
    assert {c: got.get(c, 0) for c in expected} == expected
    assert len(out) == n_active + n_churned


@pytest.mark.parametrize("months,expected", [
    ([], None),
    ([("2024-03", "100.00")], ("2024-04", 100.0, 0.0, 1)),
    ([("2024-01", "100.00"), ("2024-02", "110.00"), ("2024-04", "130.00"), (None, "5.00")],
     # Months are numbered by row (t = 0, 1, 2), so the gap is not a zero month:
     # slope 15, intercept 113.33 - 15, forecast at t = 3 is 143.33.
     ("2024-05", 430 / 3, 15.0, 3)),
])
def test_forecast_edges(spark, months, expected):
    from shoplens.operators import trends
    rows = [(m, D(r)) for m, r in months]
    mart = spark.createDataFrame(rows, "month string, revenue decimal(18,2)")
    out = trends.revenue_forecast_next_month(mart).collect()
    if expected is None:
        assert out == []
    else:
        r = out[0]
        assert (r.forecast_month, r.months_used) == (expected[0], expected[3])
        assert abs(r.forecast_revenue - expected[1]) < 1e-9 and abs(r.slope_per_month - expected[2]) < 1e-9
