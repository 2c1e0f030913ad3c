import numpy as np

from shoplens.llm.decontamination import alignment_score, contaminated

# Invented sentences for the tests.
ITEM = "which river carries the most water past the old mill before the town bridge in early spring"
FILL = " ".join(f"filler{i}" for i in range(200))


def brute(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / (2 * len(item))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 20))
        assert alignment_score(a, b) == brute(a, b)
    assert alignment_score(np.array([]), np.array([1])) == 0


def test_exact_and_edited_copies_are_found_and_clean_texts_left_alone(spark):
    edited = ITEM.replace("most", "least").replace("early spring", "late autumn")
    rows = [(1, f"{FILL} {ITEM} {FILL}"), (2, f"{FILL} {edited.upper()}!"), (3, FILL), (4, None), (5, ""),
            (6, "the old mill before the town"), (1, f"{FILL} {ITEM} {FILL}"), (None, ITEM)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ITEM, 1), (8, None, 1), (9, "two words", 1)],
                                  "item_id long, text string, doc_id int")
    found = {r.doc_id: (r.item_id, r.score) for r in contaminated(docs, items).collect()}
    assert set(found) == {1, 2, None}
    assert found[1] == (7, 1.0) and 0.6 < found[2][1] < 1
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0


def test_evenly_edited_copy_of_a_long_item_is_found(spark):
    # An invented item of 55 words; in its copy every sixth word is replaced.
    words = [f"word{i}" for i in range(55)]
    edited = [f"other{i}" if i % 6 == 5 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, f"{FILL} {' '.join(edited)} {FILL}"), (2, " ".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.score for r in contaminated(docs, items).collect()}
    assert set(found) == {1, 2} and found[2] == 1.0
    assert found[1] == brute(words, edited) > 0.7


def copy_with(words, at):
    return [f"other{i}" if i in at else w for i, w in enumerate(words)]


def test_copies_of_long_heavily_edited_and_very_short_items(spark):
    # Invented items: 300 words edited in the middle, 40 words edited throughout, two words, and one.
    long, dense = [f"long{i}" for i in range(300)], [f"dense{i}" for i in range(40)]
    edited = {1: copy_with(long, range(100, 200, 4)), 2: copy_with(dense, range(3, 40, 4)), 3: ["quiet", "harbour"],
              4: ["zephyr"], 5: long[:160]}
    items = {1: long, 2: dense, 3: ["quiet", "harbour"], 4: ["zephyr"]}
    docs = spark.createDataFrame([(i, f"{FILL} {' '.join(t)} {FILL}") for i, t in edited.items()], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(docs, table).collect()}
    assert found == {(1, 1): brute(long, edited[1]), (2, 2): brute(dense, edited[2]), (3, 3): 1.0, (4, 4): 1.0,
                     (5, 1): 160 / 300}


def test_recall_on_generated_edits(spark):
    rng = np.random.default_rng(4)
    # Made-up items that share many frequent words, and copies with a fifth to a third of the words replaced.
    word = lambda: f"common{rng.integers(12)}" if rng.random() < 0.5 else f"w{rng.integers(4000)}"
    items = [[word() for _ in range(rng.integers(8, 60))] for _ in range(80)]
    copies = [[word() if rng.random() < share else w for w in item] for item in items for share in (0.2, 0.3)]
    texts = [[word() for _ in range(80)] + c + [word() for _ in range(80)] for c in copies]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, table).collect()}
    code = {w: i for i, w in enumerate({w for t in items + texts for w in t})}
    coded = lambda words: np.array([code[w] for w in words])
    exact = {(d, i) for d, t in enumerate(texts) for i in {d // 2, (d + 7) % 80}
             if alignment_score(coded(items[i]), coded(t)) >= 0.5}
    assert len(exact) > 100 and exact <= found
