"""Vector search and chat logs against plain Python versions, on made-up rows."""

import numpy as np
import pytest

from pitlake.llm import chats, inner_products, neighbours
from pitlake.llm import vectors as shards


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 12)))]
    copies = [(900 + i, rows[0][1]) for i in range(300)]
    odd = [(1200, None), (1201, [0.0] * 12), (1202, [None] + [1.0] * 11), (1203, [float("nan")] * 12), (1204, [1.0, 2.0]), (1205, [])]
    return spark.createDataFrame(rows + copies + odd, "vec_id long, embedding array<float>")


def valid(vectors, zero):
    rows = [(r[0], r[1]) for r in vectors.collect() if r[1] and len(r[1]) == 12 and all(x is not None and x == x for x in r[1])]
    rows = sorted(r for r in rows if zero or any(r[1]))
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)


@pytest.fixture(params=[4096, 250])
def shard_rows(monkeypatch, request):
    for module in (neighbours, inner_products):
        monkeypatch.setattr(module, "SHARD_ROWS", request.param)
    monkeypatch.setattr(shards, "QUERY_ROWS", request.param // 10)


def test_nearest_vectors_recall(vectors, shard_rows):
    rows = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    ids, x = valid(vectors, zero=False)
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        gaps = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, gaps)) if j != i][:10]
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == ids[i])
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert [s for _, _, s in found] == pytest.approx([gaps[np.searchsorted(ids, v)] for _, v, _ in found])
        hits, total = hits + len({v for _, v, _ in found} & set(ids[order])), total + 10
    assert hits / total >= 0.9


@pytest.mark.parametrize("n", [1, 2, 3])
def test_few_vectors_are_all_found(spark, n):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(n)], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(few, few).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in rows) == [
        (i, j, abs(i - j)) for i in range(n) for j in range(n) if i != j]


def test_query_of_a_rare_length_finds_its_like(spark, vectors):
    rare = spark.createDataFrame([(2000, [1.0, 3.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(vectors.union(rare), rare).collect()
    assert [tuple(r) for r in rows] == [(2000, 1, 1204, 1.0)]


def test_narrow_beam_finds_the_nearest():
    x = np.arange(12.0).reshape(6, 2)
    rows = neighbours.search_graph(np.arange(6), x, np.array([9]), x[:1], k=1, beam=2)
    assert [c.tolist() for c in rows] == [[9], [0], [0.0]]


def test_largest_products_are_exact(vectors, shard_rows):
    rows = inner_products.largest_products(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    ids, x = valid(vectors, zero=True)
    whole = np.floor(256 * x).astype(np.int64)
    for i in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == ids[i])
        assert found == [(k + 1, ids[j], scores[j]) for k, j in enumerate(order)]


def test_ties_go_to_the_smaller_id(spark):
    """All other vectors are equally far from each of these."""
    rows = [(i, [float(i == j) for j in range(20)]) for i in range(20)]
    table = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 11))
    found = inner_products.largest_products(table, table.filter("vec_id = 3")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [0, 1, 2, 4, 5]


def test_large_products_are_exact(spark):
    rows = [(i, [3e4 * i + 0.5, 2e5, -7.0 * i]) for i in range(40)] + [(40, [1e6, 1e6, 1e6]), (41, [1e6, 1e6, 1e6 + 1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * c)) for c in v] for i, v in rows}
    for r in inner_products.largest_products(table, table).collect():
        assert r["score"] == sum(a * b for a, b in zip(whole[r["query_id"]], whole[r["vec_id"]]))


def test_empty_vector_table(vectors):
    none = vectors.limit(0)
    assert neighbours.nearest_neighbours(none, none).count() == inner_products.largest_products(none, none).count() == 0


def test_only_longest_conversations_remain(spark):
    """Invented chats: snapshots of one talk, a copy, a fork, repeated rows and missing values."""
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    logged = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [*talk[:2], ("user", "why?")], 6: [(None, "")], 7: talk[1:]}
    rows = [(c, t, *turn) for c, turns in logged.items() for t, turn in enumerate(turns)]
    rows += [(2, 0, "user", "hi"), (None, 0, "user", "lost"), (8, None, "user", "unnumbered")]
    out = chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    texts = {r["conv_id"]: r["text"] for r in out}
    assert set(texts) == {3, 5, 6, 7, 8}
    assert texts[5] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\nwhy?\n<|end|>\n"


def test_long_conversation_is_written_in_parts(spark):
    rows = [(1, t, "user", str(t)) for t in range(1300)] + [(2, t, "user", str(t)) for t in range(700)]
    out = sorted(chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect())
    assert [(r["conv_id"], r["part"], r["turns"]) for r in out] == [(1, 0, 1300), (1, 1, 1300), (1, 2, 1300)]
    assert "".join(r["text"] for r in out) == "".join(f"<|user|>\n{t}\n<|end|>\n" for t in range(1300))
