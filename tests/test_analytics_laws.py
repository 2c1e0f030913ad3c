"""Law checks for reports whose rows are not fixed by SQL."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shoplens import reports
from shoplens.sources.tables import read_shop_tables


def test_kmeans_is_a_lloyd_fixed_point(spark, sf001):
    rows = reports.customer_segmentation_kmeans(spark, sf001).collect()
    x = np.array([[r["recency_z"], r["frequency_z"], r["monetary_z"]] for r in rows])
    c = np.array([r["cluster"] for r in rows])
    assert set(c) <= {0, 1, 2, 3}
    centers = {k: x[c == k].mean(axis=0) for k in set(c)}
    keys = sorted(centers)
    cm = np.array([centers[k] for k in keys])
    d = ((x[:, None, :] - cm[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [keys.index(k) for k in c]]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    for col in range(3):
        assert abs(x[:, col].mean()) < 1e-6


def test_monthly_buyers_within_five_percent(spark, sf001):
    approx = {r["month"]: r["approx_buyers"] for r in reports.monthly_buyers_approx(spark, sf001).collect()}
    t = read_shop_tables(spark, sf001)
    from shoplens.operators.facts import completed_order_facts, month_label
    exact = {r["month"]: r["n"] for r in completed_order_facts(t.orders, t.order_items)
             .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy(month_label(F.col("order_date")).alias("month"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_order_value_quantiles_rank_law(spark, sf001):
    t = read_shop_tables(spark, sf001)
    from shoplens.operators.facts import completed_order_facts
    values = sorted(r["revenue"] for r in completed_order_facts(t.orders, t.order_items)
                    .where(F.col("revenue").isNotNull()).select("revenue").collect())
    n = len(values)
    for r in reports.order_value_quantiles_approx(spark, sf001).collect():
        v = r["order_value"]
        assert v in values
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
