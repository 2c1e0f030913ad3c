import tracemalloc

import numpy as np

from shoplens.llm.embedding_dedup import fit_index, link_vectors


def brute(vectors, threshold=0.9):
    ids = sorted(vectors)
    unit = np.array([vectors[i] for i in ids], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    return ids, linked


def smallest_reachable(linked):
    least = np.arange(len(linked))
    while True:
        new = np.minimum(least, np.where(linked, least[None, :], len(least)).min(axis=1))
        if (new == least).all():
            return least.tolist()
        least = new


def test_nearest_lists_find_almost_all_links(spark):
    rng = np.random.default_rng(9)
    loose = rng.normal(size=(4000, 64))
    # Partners at a cosine just above the threshold, the hardest to find, and a dense group.
    edge = loose[:1000] / np.linalg.norm(loose[:1000], axis=1)[:, None]
    edge = edge + 0.46 * (noise := rng.normal(size=edge.shape)) / np.linalg.norm(noise, axis=1)[:, None]
    dense = rng.normal(size=64) + 0.3 * rng.normal(size=(700, 64))
    vectors = dict(enumerate(np.concatenate([loose, edge, dense]).tolist()))
    ids, linked = brute(vectors)
    docs = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    counts = {r.vec_id: r.n_links for r in link_vectors(docs).collect()}
    counts, exact = np.array([counts[i] for i in ids]), linked.sum(axis=1)
    assert (counts <= exact).all() and exact[:1000].sum() > 500
    assert counts[:5000].sum() >= 0.99 * exact[:5000].sum() and counts[5000:].sum() >= 0.99 * exact[5000:].sum()


def test_each_length_is_compared_and_repeated_ids_are_not(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 2.0, 2.0]), (4, [1.0, 1.0, 1.0]), (5, [0.0, 1.0]), (5, [0.0, 1.0]),
            (None, [1.0, 0.0]), (6, [7.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found) == [
        (0, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True),
        (5, 0, 5, True), (6, 0, 6, True)]


def test_links_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    points = np.concatenate([rng.normal(size=(1500, 24)), centres[rng.integers(0, 60, 600)] + 0.25 * rng.normal(size=(600, 24)),
                             centres[0] + 0.1 * rng.normal(size=(900, 24))])
    vectors = dict(enumerate(points.tolist()))
    ids, linked = brute(vectors)
    docs = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: r for r in link_vectors(docs, visits=None, block_rows=200).collect()}
    counts = np.array([found[i].n_links for i in ids])
    assert (counts == linked.sum(axis=1)).all()
    assert [found[i].component_id for i in ids] == smallest_reachable(linked)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_large_groups_of_copies_keep_all_links(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=24)
    points = np.concatenate([rng.normal(size=(1500, 24)), centre + 0.3 * rng.normal(size=(900, 24)), np.tile(rng.normal(size=24), (600, 1))])
    vectors = dict(enumerate(points.tolist()))
    ids, linked = brute(vectors)
    docs = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_vectors(docs, visits=None, list_rows=32).collect()}
    assert [found[i] for i in ids] == linked.sum(axis=1).tolist()


def test_vectors_that_cannot_be_compared(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, []),
            (8, [1.0]), (9, [None, 1.0]), (10, [-1.0, 0.0]), (11, [1e300, 1e299])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(docs).collect()}
    assert {i: v for i, v in found.items() if v[0]} == {1: (2, 1), 2: (2, 1), 11: (2, 1)}
    assert all(found[i] == (0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10))
    assert link_vectors(docs.limit(0)).count() == 0
    assert link_vectors(docs.where("vec_id = 3")).count() == 1


def test_fitting_holds_no_table_of_all_distances(spark):
    vectors = spark.createDataFrame(
        [(i, v) for i, v in enumerate(np.random.default_rng(2).normal(size=(12_000, 16)).tolist())],
        "vec_id long, embedding array<double>")
    tracemalloc.start()
    index = fit_index(vectors, 16, 12_000, list_rows=4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Sampled vectors times centroids, in double precision, would take more than 200 MB.
    assert len(index.centroids) > 2000 and peak < 150e6
