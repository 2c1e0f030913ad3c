import numpy as np

from shoplens.llm import quality
from shoplens.llm.quality import document_quality, fit_label_model, fit_linear, score_quality


def test_label_model_recovers_hidden_classes():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.8, 0.7])
    cast = np.where(rng.random((20_000, 4)) < accuracy, truth[:, None], ~truth[:, None]).astype(np.int8)
    cast[rng.random((20_000, 4)) < 0.2] = -1
    patterns, which, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    good = fit_label_model(patterns, counts)[which.ravel()]
    assert ((good >= 0.5) == truth).mean() > 0.93


def test_scores_agree_with_labels_never_seen(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = (document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
             .where("quality IS NOT NULL").toPandas())
    kept, lost = found.loc[found.quality == 0, "keep"].mean(), 1 - found.loc[found.quality == 1, "keep"].mean()
    print(kept, lost)
    assert lost < 0.02 and kept < 0.3


def test_odd_rows(spark):
    rows = [(1, "A plain text.", 1), (1, "A plain text.", 2), (None, None, 3), (4, "", 4), (5, "!!! " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = score_quality(docs).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (None, 4)} == {0.0}
    assert score_quality(docs.limit(0)).count() == 0


def test_sample_stays_small_without_ids(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "fit_linear", lambda x, target: sizes.append(len(x)) or fit_linear(x, target))
    docs = spark.range(2000).selectExpr("cast(null AS long) AS doc_id", "concat('A plain text, number ', id, '.') AS text")
    assert score_quality(docs, sample_rows=200).count() == 2000
    assert 100 < sizes[0] < 300
