"""Sequences, waiting times, span counts, snapshots and bursts on buyers made up for the tests."""

import datetime as dt
import itertools
import os
from decimal import Decimal as D

import pytest

from shoplens.operators import repurchase
from shoplens.plans import outlook_job
from shoplens.sources.tables import (CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, ShopTables,
                                     )

START = dt.date(2024, 1, 1)


def shop(spark, purchases, segments=()):
    """``purchases``: (customer, day number, products); one completed order each."""
    orders = [(i, c, START + dt.timedelta(day), "completed", "UAE") for i, (c, day, _) in enumerate(purchases)]
    lines = [(1000 * i + n, i, p, 1, D(1), D(1)) for i, (_, _, items) in enumerate(purchases) for n, p in enumerate(items)]
    customers = [(c, None, None, None, segment, None, None) for c, segment in segments]
    catalog = [(p, None, None, D(1), None, None) for p in {line[2] for line in lines if line[2] is not None}]
    return ShopTables(*(spark.createDataFrame(rows, schema) for rows, schema in (
        (customers, CUSTOMERS_SCHEMA), (catalog, PRODUCTS_SCHEMA), (orders, ORDERS_SCHEMA), (lines, ORDER_ITEMS_SCHEMA))))


def follows(history, pattern):
    days = iter(history)
    return all(any(set(wanted) <= bought for bought in days) for wanted in pattern)


def test_patterns_equal_brute_force(spark):
    purchases = [(1, 0, [1, 2]), (1, 3, [2]), (1, 9, [3, 1]), (2, 1, [1]), (2, 1, [2, 2]), (2, 5, [3]), (3, 0, [3]),
                 (3, 1, [1, None]), (3, 2, [3]), (None, 0, [1]), (4, 0, [2])]
    histories = {}
    for c, day, items in purchases:
        if c is not None:
            histories.setdefault(c, {}).setdefault(day, set()).update(p for p in items if p)
    histories = [[days[d] for d in sorted(days)] for days in histories.values()]
    sets = [s for n in (1, 2, 3) for s in itertools.combinations((1, 2, 3), n)]
    count = {p: sum(follows(h, p) for h in histories) for n in (1, 2, 3) for p in itertools.product(sets, repeat=n)}
    expected = {p: (n, n / 4, n / count[p[:-1]]) for p, n in count.items() if n >= 2 and len(p) > 1}
    got = repurchase.next_purchase_patterns(shop(spark, purchases), 0.5).collect()
    assert {tuple(map(tuple, r.pattern)): tuple(r)[1:] for r in got} == expected and expected
    assert repurchase.next_purchase_patterns(shop(spark, [])).collect() == []


def test_waiting_curve_worked_out_by_hand(spark):
    # Waits of segment A: 2 and 4 ended, 4 and 6 unfinished; of the null segment: one of 10, unfinished.
    t = shop(spark, [(1, 0, [1]), (1, 2, [1]), (1, 2, [2]), (1, 6, [1]), (2, 4, [1]), (3, 0, [1])],
             [(1, "A"), (2, "A"), (3, None)])
    got = repurchase.repurchase_time_by_segment(t, START + dt.timedelta(10)).collect()
    assert [tuple(r) for r in sorted(got)] == [("A", 2, 4, 1, 0.75), ("A", 4, 3, 1, pytest.approx(0.5))]


def test_any_span_is_answered_from_the_sketches(spark):
    days = {1: [0, 5, 900], 2: [5], 3: [63, 64], 4: [127, 128, 365]}
    sketches = repurchase.buyer_sketches(shop(spark, [(c, d, [1]) for c, ds in days.items() for d in ds])).cache()
    spans = [(START + dt.timedelta(end), length) for end in (0, 5, 64, 127, 128, 400, 901, 1500)
             for length in (1, 2, 7, 63, 64, 365, 1001, 3000)]
    got = repurchase.buyers_in_spans(sketches, spark.createDataFrame(spans, "span_end date, span_days int")).collect()
    for r in got:
        end = (r.span_end - START).days
        exact = sum(any(end - r.span_days < d <= end for d in ds) for ds in days.values())
        assert r.approx_buyers == exact, r
    assert len(got) == len(spans)


def test_later_orders_leave_earlier_features_alone(spark):
    early = [(1, 0, [1]), (1, 30, [1]), (2, 10, [1]), (3, 100, [1])]
    segments, snapshot = [(c, "A") for c in (1, 2, 3)], (START + dt.timedelta(60),)
    before, after = ({r.customer_id: r.asDict() for r in outlook_job.buyer_snapshots(shop(spark, rows, segments), snapshot)
                      .collect()} for rows in (early, early + [(1, 61, [1]), (2, 241, [1])]))
    assert set(before) == {1, 2} and before[1]["lapsed"] == 1 and after[1]["lapsed"] == 0 and after[2]["lapsed"] == 1
    for c in before:
        assert before[c] | {"lapsed": None} == after[c] | {"lapsed": None}
    assert (before[1]["days_silent"], before[1]["orders_to_date"], before[2]["mean_gap"]) == (30, 2, 50.0)
