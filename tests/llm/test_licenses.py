import math
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm.licenses import (NOTICES, PHRASES, SLACK, Notice, Notices, known_words, license_notices,
                                   scan_licenses)
from shoplens.llm.words import PUNCTUATION, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute(text, containment=0.8):
    words, starts, base = split(text), [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(parts)] == parts:
                starts.append(i)
                base.add(label)
    labels = set(base)
    for notice in NOTICES:
        known, needed, barred = (set(part.split()) for part in notice[1:])
        size = math.ceil(SLACK * len(notice.text.split()))
        if needed <= set(words) and len(known & set(words)) >= containment * len(known):
            windows = (set(words[i:i + size]) for i in range(len(words)))
            if any(len(known & w) >= containment * len(known) and needed <= w and not barred & w for w in windows):
                labels.add(notice.label)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)))


def test_built_rows(spark):
    filler = " ".join(f"w{i}" for i in range(500))
    texts = ["Licensed under the APACHE\nLicense. MIT license cc-by", None, "", "été ÉTÉ gnu-general public License",
             f"{filler} redistribution and use in source, or binary forms with or without modification are permitted {filler}",
             "mit", "license", "Permission is granted free of charge to any person obtaining a copy of software", filler * 20]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "MIT License", "x"), (0, texts[0], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    found = scan_licenses(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:7] == brute("MIT License" if r.doc_id is None else texts[r.doc_id])
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_all_documents_equal_brute_force(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in license_notices(spark, sf001).collect():
        assert tuple(r)[1:7] == brute(texts[r.doc_id])


def test_wrapped_notices_and_similar_licences(spark):
    wrapped = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    lesser = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General\n"
              "Public License as published by the Free Software Foundation")
    whole = next(n.text for n in NOTICES if n.label == "mit").split()
    texts = {wrapped: "bsd", "GNU General Public License": "gpl", "Licensed under CC BY 4.0": "cc-by", lesser: "lgpl",
             "\n".join(whole[20:]): "mit", "Released under the BSD license": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


@pytest.mark.parametrize("containment", [0.3, 0.6, 0.8, 1.0])
def test_filters_lose_no_run_whatever_the_word_order(containment):
    draw = np.random.default_rng(5)
    notices = [Notice("a", "p q r s t u v w x y", "p"), Notice("b", "a b c d e p", "a", "z"), Notice("c", "k k l", "")]
    known = known_words(notices)
    for _ in range(150):
        texts = [" ".join(draw.choice(list("abcdeklpqrstuvwxyz0123"), draw.integers(0, 60))) for _ in range(4)]
        joined = Notices(notices, containment, known, draw.integers(0, 9, len(known)))
        words = split_words(pa.array(texts), PUNCTUATION)
        found = {(int(words.rows[m[0]]), m[1], round(m[4], 9)) for m in joined.matches(words)}
        best = {(row, label): max(s for r, n, s in found if (r, n) == (row, label)) for row, label, _ in found}
        expected = {}
        for row, text in enumerate(texts):
            parts = text.split()
            for notice in notices:
                sought, needed, barred = (set(part.split()) for part in notice[1:])
                width = math.ceil(SLACK * len(notice.text.split()))
                for window in (set(parts[i:i + width]) for i in range(len(parts))):
                    share = round(len(window & sought) / len(sought), 9)
                    if share >= containment - 1e-9 and needed <= window and not window & barred:
                        expected[row, notice.label] = max(share, expected.get((row, notice.label), 0))
        assert best == expected
