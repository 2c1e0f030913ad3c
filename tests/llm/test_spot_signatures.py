"""Signatures after common words against a plain version; the texts are made up for the test."""

import base64
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import spot_signatures as spots
from shoplens.llm.words import word_hash

COMMON = ["the", "of", "and"]
TEXTS = ["the red fox of Woods and the tall trees sleep", "", None, "  \n ", "the of and the", "alone",
         "THE red fox, of woods! And the tall trees sleep", "the red fox of woods and", "é ü the ß of ñ ø å",
         "the a b", "c the red fox woods"]


@pytest.fixture()
def common():
    return np.sort([word_hash(w) & (spots.SLOTS - 1) for w in COMMON])


def plain_chains(text):
    """Anchor and next three content words, as words; a text without a full chain is one chain."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    chains = set()
    for at, word in enumerate(words):
        following = [w for w in words[at:] if w not in COMMON][:spots.CHAIN]
        if word in COMMON and len(following) == spots.CHAIN:
            chains.add((word, *following))
    return chains or ({tuple(words)} if words else set())


def test_signatures_equal_plain_chains(common):
    found = list(spots.signature_sets(pa.array(TEXTS), common))
    expected = [plain_chains(t) for t in TEXTS]
    assert [len(s) for s in found] == [len(s) for s in expected]
    for a, left in zip(found, expected):
        for b, right in zip(found, expected):
            exact = len(left & right) / len(left | right) if left | right else 1.0
            assert spots.jaccard(a, b) == pytest.approx(exact)
            assert spots.jaccard(a, b, 0.5) == pytest.approx(exact if exact >= 0.5 else 0.0)


def test_common_words_are_the_most_frequent_of_all_texts(spark, common):
    rows = [("the of and " * 50,), ("rare words the of and",), (None,), ("",)]
    docs = spark.createDataFrame(rows, "text string").repartition(3)
    assert spots.common_words(docs, 3).tolist() == common.tolist()
    assert spots.common_words(docs.where("false"), 3).tolist() == []


def test_fingerprint_columns_and_likeness(spark, common):
    rows = [(i, t, TEXTS[0]) for i, t in enumerate(TEXTS)]
    printed = spots.with_fingerprints(spark.createDataFrame(rows, "n_chars long, text string, other string"), common,
                                      {"text": "fingerprint", "other": "other_fingerprint"})
    alike = spots.likeness(F.col("fingerprint"), F.col("other_fingerprint"))
    got = {r.n_chars: r for r in printed.withColumn("alike", alike).collect()}
    assert got[0].fingerprint == got[6].fingerprint and got[0].alike == got[6].alike == 1.0
    assert got[1].fingerprint == got[2].fingerprint == "" and got[1].alike == 0.0
    assert len(base64.b64decode(got[5].fingerprint)) == 4 and 0 < got[7].alike < 1
    assert printed.where("false").collect() == []
