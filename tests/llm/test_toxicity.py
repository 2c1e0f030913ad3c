import os

import numpy as np
import pyarrow as pa

from shoplens.llm import toxicity
from shoplens.llm.toxicity import Network, _sigmoid, fit_toxicity, score_toxicity, toxic_documents, train


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(3, 2)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, labels = rng.normal(size=(5, 4, 3)), np.array([0, 1, 1, 0])
    real = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    slopes = network.gradients(x, real, labels)

    def loss():
        p = _sigmoid(network.logits(x, real))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for key, weight in network.weights.items():
        for i in range(weight.size):
            weight.flat[i] += 1e-2
            high = loss()
            weight.flat[i] -= 2e-2
            low = loss()
            weight.flat[i] += 1e-2
            assert abs((high - low) / 2e-2 - slopes[key].flat[i]) < 2e-3


def test_scores_do_not_depend_on_neighbours_and_cover_the_whole_text():
    # "grumblefoo" is an invented insult for the test.
    rng = np.random.default_rng(1)
    plain = [" ".join(f"w{i}" for i in rng.integers(0, 50, 60)) for _ in range(120)]
    texts = [t + " grumblefoo" * (i % 2) for i, t in enumerate(plain)]
    model = train(texts, np.arange(120) % 2, 0.5, steps=120)
    long = "w1 w2 w3 " * 5000
    several = model.scores(pa.array([None, "", long, long + "grumblefoo " + long, "Grumblefoo!"]))
    assert np.allclose(several[3], model.scores(pa.array([long + "grumblefoo " + long]))[0], atol=1e-5)
    assert several[3] > 0.5 > several[2] and several[0] == several[1] and np.isfinite(several).all()


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = (toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
             .where("held_out AND toxic IS NOT NULL").toPandas())
    caught = found.loc[found.toxic == 1, "predicted"].mean()
    false_alarms = found.loc[found.toxic == 0, "predicted"].mean()
    # About a tenth of the toxic labels sit on garbled copies that lost every insult, so no text model finds them.
    assert caught > 0.85 and false_alarms < 0.01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5), (1, "a b", 0.1), (None, None, None), (3, "", 0.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, labels)).count() == 4
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels.limit(0))).count() == 0


def test_training_does_not_run_in_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, toxic_share: os.getpid())
    assert fit_toxicity(docs, labels) != os.getpid()
