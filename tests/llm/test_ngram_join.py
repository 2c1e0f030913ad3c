from shoplens.llm.ngram_join import jaccard_components, one_per_group, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    """(set size, smallest linked id) by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders, parent = {}, {i: i for i in sets}
    for i, found in sets.items():
        for s in found:
            holders.setdefault(s, []).append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def components(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_documents_equal_brute_force(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert components(near_duplicates(spark, sf001)) == brute(texts)


def test_chains_thresholds_and_odd_texts(spark):
    words = [f"w{i}" for i in range(49)]
    texts = {9: " ".join(words)}
    for step in range(1, 9):  # each copy differs a little more, so only neighbours are linked
        words = [*words[3:], *(f"n{step}x{i}" for i in range(3))]
        texts[9 - step] = "\t".join(words).upper()
    texts |= {20: None, 21: "", 22: " \n", 23: "one two", 24: "ONE  two", 25: "two one", 26: "x " * 30_000, 27: "x x x x x"}
    rows = [(i, t, i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class long")
    expected = brute(texts)
    assert {v[1] for k, v in expected.items() if k < 10} == {1}
    # Any order of shingles gives the same links.
    for common_at in (1, 3, 50):
        assert components(jaccard_components(docs, common_at=common_at)) == expected
    assert jaccard_components(docs.unionByName(docs)).count() == 2 * len(rows)
    assert jaccard_components(docs.limit(0)).count() == 0


def test_crowds_of_similar_sets(spark):
    """More holders of one passage than are paired one by one, some of them over the threshold."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = {i: f"{passage} " + " ".join(f"t{i // 3 if i % 2 else i}x{j}" for j in range(17 - i % 2)) for i in range(240)}
    texts |= {300 + i: f"{passage} " + " ".join(f"t{i}x{j}" for j in range(13)) for i in range(4)}
    expected = brute(texts)
    assert 1 < len({c for _, c in expected.values()}) < len(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for common_at in (2, 500):
        assert components(jaccard_components(docs, common_at=common_at)) == expected


def test_repeated_and_missing_ids(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, one), (1, two), (2, f"{one} end"), (3, f"{two} end"), (None, f"{one} end"), (None, "never seen with an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in jaccard_components(docs).collect())
    assert found == [(0, 1, 0), (0, 37, 1), (1, 36, 1), (1, 36, 1), (2, 37, 1), (3, 37, 1)]


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: copies with repeated and missing ids, and texts of their own.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(4, text, "a"), (4, text, "a"), (4, text, "b"), (9, text + " more", "a"), (None, text, "a"),
            (None, "no id here", "a"), (None, "no id here", "b"), (5, "on its own", "a"), (6, None, "a"), (7, "", "a"), (None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (4, text, "a"), (None, "no id here", "a"), (5, "on its own", "a"), (6, None, "a"), (7, "", "a"), (None, None, "a")]))
    assert one_per_group(docs.limit(0)).count() == 0
