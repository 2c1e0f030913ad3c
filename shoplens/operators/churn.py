"""Churn model training, scoring and evaluation with Spark MLlib.

The forest: 100 trees, depth at most 10, two candidate features per split
(the floor of the square root of eight features), bootstrap samples, seed 42,
and balanced class weights.  Codes for segment and country are plain numbers
to the trees.  A missing feature value (NaN) is sent below every split by a
sentinel far below any real feature (refunds can make spend negative).

Evaluation works on any scored frame with ``churned`` (true label 0/1),
``churn_probability`` and ``churn_prediction``: the classification report,
the exact ROC AUC and the high-risk list all run as distributed aggregates.
"""

from __future__ import annotations

from pyspark.ml.classification import (RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import pct_half_up
from shoplens.functions.ranking import stable_partitions
from shoplens.operators.features import FEATURES

MISSING_SENTINEL = -1e30
# Memory for one pass of split statistics: more nodes are split per pass over
# the data, so a deep forest needs fewer passes.
TREE_AGGREGATE_MB = 1024
#: Every pass reads a row with its draws and node ids for all trees, almost 2 KB with 100 trees.
TRAINING_ROWS_PER_PARTITION = 100_000


def training_frame(vectors: DataFrame) -> DataFrame:
    """Feature lists as MLlib vectors, with NaN replaced by the sentinel."""
    clean = F.transform("features", lambda x: F.when(F.isnan(x), F.lit(MISSING_SENTINEL)).otherwise(x))
    return vectors.withColumn("features_vec", array_to_vector(clean))


def train_churn_forest(train: DataFrame, num_trees: int = 100, max_depth: int = 10,
                       seed: int = 42) -> RandomForestClassificationModel:
    """Fit the class-weighted forest on rows with ``features_vec``, ``label``, ``weight``.

    Node ids are cached between passes and checkpointed every ten passes to
    the shared folder, so a lost executor does not restart the fit.  Rows are
    laid out in a number of partitions fixed by the row count, sorted by customer id
    first: MLlib's bootstrap draws depend on partition layout, so a fixed
    layout makes the fit repeatable for a given seed and data.
    """
    partitions = stable_partitions(train.count(), TRAINING_ROWS_PER_PARTITION)
    data = (train.repartition(partitions, "customer_id")
            .sortWithinPartitions("customer_id")
            .select("features_vec", "label", "weight"))
    rf = RandomForestClassifier(featuresCol="features_vec", labelCol="label",
                                weightCol="weight", numTrees=num_trees, maxDepth=max_depth,
                                featureSubsetStrategy="2", impurity="gini",
                                bootstrap=True, seed=seed,
                                maxMemoryInMB=TREE_AGGREGATE_MB, cacheNodeIds=True,
                                checkpointInterval=10)
    return rf.fit(data)


def forest_summary(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree of a fitted forest: index, depth, node count, weight."""
    rows = [(i, tree.depth, tree.numNodes, float(w))
            for i, (tree, w) in enumerate(zip(model.trees, model.treeWeights))]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, weight double")


def score(model: RandomForestClassificationModel, frame: DataFrame) -> DataFrame:
    """Adds the class-1 ``churn_probability`` and the 0/1 ``churn_prediction``."""
    out = model.transform(frame)
    p = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return (out.withColumn("churn_probability", p)
            .withColumn("churn_prediction", (F.col("churn_probability") > 0.5).cast("int"))
            .drop(model.getProbabilityCol(), model.getRawPredictionCol(), model.getPredictionCol()))


def feature_importance(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """Impurity-based importance per feature (sums to 1), largest first."""
    values = model.featureImportances.toArray().tolist()
    rows = list(zip(FEATURES, [float(v) for v in values]))
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.desc("importance"), "feature"))


def classification_report(scored: DataFrame, label: str = "churned",
                          prediction: str = "churn_prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and averages.

    The confusion counts come from one global aggregate; every 0/0 is 0.
    """
    y, p = F.col(label), F.col(prediction)

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("double")

    c = scored.agg(cnt((y == 1) & (p == 1)).alias("tp"), cnt((y == 0) & (p == 1)).alias("fp"),
                   cnt((y == 1) & (p == 0)).alias("fn"), cnt((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    def f1(pr, rc):
        return F.when(pr + rc == 0, F.lit(0.0)).otherwise(2 * pr * rc / (pr + rc))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    c = (c.withColumn("p0", ratio(tn, tn + fn)).withColumn("r0", ratio(tn, tn + fp))
          .withColumn("p1", ratio(tp, tp + fp)).withColumn("r1", ratio(tp, tp + fn))
          .withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))
          .withColumn("s0", tn + fp).withColumn("s1", tp + fn).withColumn("n", tp + fp + fn + tn))
    s0, s1, n = F.col("s0"), F.col("s1"), F.col("n")

    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("label"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        sup.cast("bigint").alias("support"))

    def weighted(a, b):
        return ratio(s0 * F.col(a) + s1 * F.col(b), n)

    none = F.lit(None).cast("double")
    rows = F.array(
        row("Active", F.col("p0"), F.col("r0"), F.col("f0"), s0),
        row("Churned", F.col("p1"), F.col("r1"), F.col("f1"), s1),
        row("accuracy", none, none, ratio(tp + tn, n), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    return c.select(F.inline(rows))


def roc_auc(scored: DataFrame, label: str = "churned", score_col: str = "churn_probability",
            places: int = 3, bucket_count: int | None = None) -> DataFrame:
    """Exact, tie-aware area under the ROC curve, rounded half-up.

    AUC = P(score of a random positive > score of a random negative), a tie
    counting one half.  Rows are first collapsed to one row per distinct
    score.  The running count of negatives below each score is distributed:
    scores fall into ordered buckets, a small table of bucket totals gives
    each bucket its offset, and the running sum is taken within a bucket only.
    By default there is a bucket for every 65,536 rows, 1,024 at least.
    """
    bucket_count = bucket_count or max(1024, scored.count() >> 16)
    s = F.col(score_col)
    per_score = (scored.where(s.isNotNull() & F.col(label).isNotNull())
                 .groupBy(s.alias("_s"))
                 .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
                      F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_neg"))
                 .withColumn("_b", F.least(F.greatest(F.floor(F.col("_s") * bucket_count),
                                                      F.lit(0)), F.lit(bucket_count - 1))))
    totals = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    before = totals.withColumn("_off", F.coalesce(F.sum("_bneg").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_bneg")
    within = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    # The bucket table has at most bucket_count rows: a bounded broadcast.
    ranked = (per_score.join(F.broadcast(before), "_b")
              .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0))))
    twice = (F.col("_pos").cast("decimal(38,0)") *
             (2 * F.col("_below") + F.col("_neg")).cast("decimal(38,0)"))
    agg = ranked.agg(F.sum(twice).alias("_num2"),
                     F.sum("_pos").cast("bigint").alias("positives"),
                     F.sum("_neg").cast("bigint").alias("negatives"))
    denom = (F.col("positives").cast("decimal(38,0)") * F.col("negatives").cast("decimal(38,0)") * 2)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.round(F.col("_num2").cast("decimal(30,0)") / denom.cast("decimal(30,0)"), places))
    return agg.select(auc.cast("double").alias("roc_auc"),
                      F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"))


def high_risk(scored: DataFrame, columns: list[str], threshold: float = 0.7, n: int = 10) -> DataFrame:
    """The ``n`` rows with probability strictly above ``threshold``, highest first.

    Ties go to the smaller customer id.  Spark plans this as a distributed
    top-k (each task keeps its own best ``n``), never a full sort.
    """
    return (scored.where(F.col("churn_probability") > threshold)
            .orderBy(F.desc("churn_probability"), F.asc("customer_id"))
            .limit(n).select(*columns))


def churn_predictions(scored: DataFrame) -> DataFrame:
    """The published predictions table: seven columns, one row per buyer."""
    return scored.select("customer_id", "total_orders", "total_spent", "days_since_last_order",
                         F.col("churn_probability").cast("double").alias("churn_probability"),
                         F.col("churn_prediction").cast("int").alias("churn_prediction"),
                         F.col("churned").cast("int").alias("churned"))


def churn_rate_by_group(base: DataFrame) -> DataFrame:
    """Buyers, churned buyers and churn rate per (segment, country)."""
    return (base.groupBy("segment", "country").agg(
                F.count(F.lit(1)).alias("buyers"),
                F.sum("churned").cast("bigint").alias("churned_buyers"))
            .withColumn("churn_rate_pct", pct_half_up(F.col("churned_buyers"), F.col("buyers")))
            .orderBy(F.asc_nulls_first("segment"), F.asc_nulls_first("country")))



def calibration_by_decile(scored: DataFrame, deciles: int = 10) -> DataFrame:
    """Observed churn against predicted probability, per probability decile.

    A score ``p`` falls in bucket ``floor(p * deciles)`` (1.0 in the last).
    Per bucket: buyers, mean predicted probability, churned buyers and the
    observed churn rate.  Well-calibrated scores have the two rates close.
    """
    p = F.col("churn_probability")
    return (scored.where(p.isNotNull())
            .groupBy(F.least(F.floor(p * deciles), F.lit(deciles - 1)).cast("int").alias("decile"))
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.avg(p).alias("mean_probability"),
                 F.sum("churned").cast("bigint").alias("churned_buyers"))
            .withColumn("observed_rate", F.col("churned_buyers") / F.col("buyers"))
            .orderBy("decile"))
