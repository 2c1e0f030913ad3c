"""End-to-end churn job: features, split, forest, hold-out evaluation, publish.

Steps:

1. one feature row per buyer, with the label and an exact stratified split;
2. the feature frame is checkpointed to the shared folder, so training,
   scoring and evaluation all read one stored snapshot and a lost executor
   never forces the feature joins to rerun;
3. the class-weighted forest is fitted on the training rows;
4. hold-out rows are scored for the classification report, the exact ROC AUC
   and the feature importances;
5. every buyer (training rows included) is scored and the predictions table
   is replaced; the high-risk list is taken from it.

The fitted model is kept per session and inputs, so the reports that need
it share one fit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import churn, features
from shoplens.session import shared_dir
from shoplens.sources.sinks import input_version, replace_parquet
from shoplens.sources.tables import SHOP_TABLES, read_shop_tables, table_path

AS_OF = dt.date(2024, 12, 31)
CHURN_DAYS = 180


@dataclass(frozen=True)
class ChurnFit:
    """Per-buyer modelling frame (features, label, split) and the fitted forest."""

    frame: DataFrame
    model: RandomForestClassificationModel


_FITS: dict[tuple, ChurnFit] = {}


def modelling_frame(base: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Base features joined with the feature vector, label and split of each buyer."""
    vectors = features.churn_feature_vectors(base)
    split = features.stratified_split(base.select("customer_id", "churned"), test=test, seed=seed)
    return churn.training_frame(
        base.join(vectors, "customer_id").join(split.select("customer_id", "split"), "customer_id"))


def fit_churn(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = CHURN_DAYS,
              test: float = 0.2, seed: int = 42) -> ChurnFit:
    """Build the modelling frame for the tables in ``folder`` and fit the forest."""
    # The application id is unique per SparkContext, so a new session never
    # picks up a model whose checkpointed frame belongs to a stopped one.
    # Changed input files need a new fit too.
    version = input_version(spark, *(table_path(folder, stored) for stored, _ in SHOP_TABLES.values()))
    key = (spark.sparkContext.applicationId, folder, version, as_of, days, test, seed)
    if key not in _FITS:
        shared_dir(spark)
        base = features.churn_base_features(read_shop_tables(spark, folder), as_of, days) \
            .checkpoint(eager=True)
        frame = modelling_frame(base, test, seed).checkpoint(eager=True)
        train = features.balanced_class_weights(frame.where(F.col("split") == "train"))
        _FITS[key] = ChurnFit(frame, churn.train_churn_forest(train, seed=seed))
    return _FITS[key]


def scored_buyers(fit: ChurnFit) -> DataFrame:
    """Every buyer with the model's probability and 0/1 prediction."""
    return churn.score(fit.model, fit.frame)


def run(spark: SparkSession, folder: str, out_dir: str, as_of: dt.date = AS_OF,
        days: int = CHURN_DAYS) -> dict[str, DataFrame]:
    """Run the whole churn job and publish its outputs under ``out_dir``.

    Returns the stored outputs read back: ``predictions`` (the published
    table), ``report``, ``roc_auc``, ``importance`` and ``high_risk``.
    """
    fit = fit_churn(spark, folder, as_of, days)
    scored = scored_buyers(fit)
    holdout = scored.where(F.col("split") == "test")
    out = {
        "report": replace_parquet(churn.classification_report(holdout), f"{out_dir}/holdout_report"),
        "roc_auc": replace_parquet(churn.roc_auc(holdout), f"{out_dir}/holdout_roc_auc"),
        "importance": replace_parquet(churn.feature_importance(spark, fit.model),
                                      f"{out_dir}/feature_importance"),
        "predictions": replace_parquet(churn.churn_predictions(scored), f"{out_dir}/churn_predictions"),
    }
    out["high_risk"] = replace_parquet(
        churn.high_risk(out["predictions"].join(fit.frame.select("customer_id", "segment"), "customer_id"),
                        ["customer_id", "segment", "total_spent", "churn_probability"]),
        f"{out_dir}/high_risk_customers")
    return out


