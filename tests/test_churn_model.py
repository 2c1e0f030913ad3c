"""Model checks that need no SQL: exact split sizes, weight laws, score ranges."""

import math

from pyspark.sql import functions as F

from shoplens import reports
from shoplens.operators import churn, features
from shoplens.plans import churn_job


def test_split_sizes_are_exact_and_stratified(spark, sf001):
    split = reports.churn_train_test_split(spark, sf001)
    rows = split.groupBy("churned", "split").count().collect()
    n = sum(r["count"] for r in rows)
    test_total = sum(r["count"] for r in rows if r["split"] == "test")
    assert test_total == math.ceil(0.2 * n)
    for c in {r["churned"] for r in rows}:
        nc = sum(r["count"] for r in rows if r["churned"] == c)
        tc = sum(r["count"] for r in rows if r["churned"] == c and r["split"] == "test")
        exact = test_total * nc / n
        assert math.floor(exact) <= tc <= math.ceil(exact)
    assert split.select("customer_id").distinct().count() == n == split.count()


def test_split_does_not_depend_on_partitions_or_buckets(spark, sf001):
    base = reports.churn_base_features(spark, sf001).select("customer_id", "churned")
    a = features.stratified_split(base.repartition(3)).collect()
    b = features.stratified_split(base.repartition(11, "churned"), buckets_bits=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_class_weights_balance_the_classes(spark, sf001):
    w = reports.churn_class_weights(spark, sf001)
    m = w.count()
    per_class = w.groupBy("churned").agg(F.sum("weight").alias("s")).collect()
    k = len(per_class)
    for r in per_class:
        assert abs(r["s"] - m / k) < 1e-6
    assert abs(sum(r["s"] for r in per_class) - m) < 1e-6


def test_forest_scores_and_importances(spark, sf001):
    scored = reports.score_customers(spark, sf001)
    stats = scored.agg(F.min("churn_probability"), F.max("churn_probability"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == reports.churn_base_features(spark, sf001).count()
    bad = scored.where((F.col("churn_prediction") == 1) != (F.col("churn_probability") > 0.5)).count()
    assert bad == 0
    auc = churn.roc_auc(scored.where(F.col("split") == "test")).first()["roc_auc"]
    assert auc > 0.6
    imp = reports.churn_feature_importance(spark, sf001).collect()
    assert [r["feature"] for r in imp] != [] and len(imp) == 8
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-6
    assert all(r["importance"] >= 0 for r in imp)


def test_roc_auc_is_chance_on_shuffled_labels(spark):
    # Labels drawn independently of the score: the exact AUC sits near one half.
    rows = [(i, (i * 7919) % 1000 / 1000.0, (i * 104729) % 2) for i in range(4000)]
    df = spark.createDataFrame(rows, "customer_id long, churn_probability double, churned int")
    auc = churn.roc_auc(df).first()["roc_auc"]
    assert 0.45 < auc < 0.55


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(1, 0.5, 1), (2, 0.5, 0), (3, 0.9, 1), (4, 0.1, 0)]
    df = spark.createDataFrame(rows, "customer_id long, churn_probability double, churned int")
    r = churn.roc_auc(df).first()
    # Pairs: (0.5 vs 0.5) tie = 0.5, (0.5 vs 0.1) = 1, (0.9 vs 0.5) = 1, (0.9 vs 0.1) = 1.
    assert r["roc_auc"] == 0.875 and r["positives"] == 2 and r["negatives"] == 2


def test_model_run_publishes_every_buyer(spark, sf0001):
    out = churn_job.run(spark, sf0001, spark.sparkContext.getCheckpointDir() + "/model-run")
    preds = out["predictions"]
    assert preds.count() == reports.churn_base_features(spark, sf0001).count()
    assert out["report"].count() == 5
    assert out["importance"].count() == 8
    assert out["high_risk"].where(F.col("churn_probability") <= 0.7).count() == 0


def test_holdout_evaluation_reports(spark, sf001):
    report = {r["label"]: r for r in reports.churn_holdout_report(spark, sf001).collect()}
    assert set(report) == {"Active", "Churned", "accuracy", "macro avg", "weighted avg"}
    test_rows = reports.score_customers(spark, sf001).where(F.col("split") == "test").count()
    assert report["accuracy"]["support"] == test_rows
    assert report["Active"]["support"] + report["Churned"]["support"] == test_rows
    auc = reports.churn_holdout_roc_auc(spark, sf001).first()
    assert auc["positives"] + auc["negatives"] == test_rows and auc["roc_auc"] > 0.6


def test_calibration_buckets_cover_every_buyer(spark, sf001):
    cal = reports.churn_calibration_by_decile(spark, sf001).collect()
    assert sum(r["buyers"] for r in cal) == reports.churn_base_features(spark, sf001).count()
    for r in cal:
        assert r["decile"] / 10 <= r["mean_probability"] <= (r["decile"] + 1) / 10
        assert 0.0 <= r["observed_rate"] <= 1.0


def _planted(spark, shuffle_labels):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        x = [rng.random() for _ in range(8)]
        label = 1.0 if x[4] + 0.1 * rng.random() > 0.55 else 0.0
        rows.append((i, x, label))
    if shuffle_labels:
        labels = [r[2] for r in rows]
        rng.shuffle(labels)
        rows = [(r[0], r[1], lab) for r, lab in zip(rows, labels)]
    df = spark.createDataFrame(rows, "customer_id long, features array<double>, label double")
    return df.withColumn("churned", F.col("label").cast("int"))


def test_forest_recovers_a_planted_signal_and_not_noise(spark):
    # Made-up feature rows: the label follows the fifth feature, or is shuffled.
    for shuffled, lo, hi in ((False, 0.9, 1.0), (True, 0.35, 0.65)):
        frame = churn.training_frame(features.stratified_split(_planted(spark, shuffled)))
        train = features.balanced_class_weights(frame.where(F.col("split") == "train"))
        model = churn.train_churn_forest(train, num_trees=30, max_depth=5)
        test = churn.score(model, frame.where(F.col("split") == "test"))
        auc = churn.roc_auc(test).first()["roc_auc"]
        assert lo <= auc <= hi, (shuffled, auc)
        if not shuffled:
            importance = model.featureImportances.toArray()
            assert importance.argmax() == 4


def test_training_partitions_stay_small_on_many_rows(spark, monkeypatch):
    class Layout:
        def __init__(self, **settings):
            pass

        def fit(self, data):
            return data.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    monkeypatch.setattr(churn, "RandomForestClassifier", Layout)
    rows = spark.range(4_000_000).select(F.col("id").alias("customer_id"), F.lit(0.0).alias("features_vec"),
                                         F.lit(1.0).alias("label"), F.lit(1.0).alias("weight"))
    assert churn.train_churn_forest(rows) < 150_000
