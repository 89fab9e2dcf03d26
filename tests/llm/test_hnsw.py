"""Graph search against comparing a query with every vector."""

import tracemalloc

import numpy as np

from rowkeeper.llm import hnsw


def test_search_finds_the_nearest_of_all_vectors():
    rng = np.random.default_rng(3)
    for n, size in ((1, 4), (2, 4), (40, 3), (900, 16)):
        vectors = rng.normal(size=(n, size))
        queries = np.concatenate((vectors[:30], rng.normal(size=(300, size)), np.zeros((1, size))))
        graph, order = hnsw.build(vectors)
        found = hnsw.search(graph, queries)
        assert found.shape == (len(queries), hnsw.SEARCH_WIDTH)
        hits = wanted = 0
        for nodes, score in zip(found[:-1], queries @ vectors[order].T):
            real = nodes[nodes >= 0]
            assert len(real) == len(set(real.tolist())) == min(n, hnsw.SEARCH_WIDTH)
            assert (np.diff(score[real]) < 1e-5).all()
            best = np.argsort(-score)[:10]
            hits, wanted = hits + len(np.intersect1d(real[:10], best)), wanted + len(best)
        assert hits == wanted if n < hnsw.SEARCH_WIDTH else hits > 0.99 * wanted


def test_search_follows_only_links_that_exist():
    # two nodes linked to each other, and a third that nothing leads to
    vectors = np.array([[1, 0], [0, 1], [5, 5]], np.float32)
    links = np.array([[1, -1], [0, -1], [-1, -1]])
    nodes, near = hnsw._search(vectors, links, np.ones((2, 2), np.float32) * [[1], [2]], np.array([0, 2]), 3)
    assert sorted(nodes[0].tolist()) == [-1, 0, 1] and nodes[1].tolist() == [2, -1, -1]
    assert near[0].tolist() == [1, 1, -np.inf] and near[1, 0] == 20


def test_search_remembers_a_node_in_one_byte():
    rng = np.random.default_rng(4)
    vectors, links = rng.normal(size=(30_000, 2)).astype(np.float32), rng.integers(0, 30_000, (30_000, 8))
    tracemalloc.start()
    hnsw._search(vectors, links, vectors[:200], np.zeros(200, int), 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * 200 * 30_000
