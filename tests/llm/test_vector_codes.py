"""Vector codes against assigning every part to every entry, on small invented vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from veloledger.llm import vector_codes
from veloledger.llm.metric_tree import Tree, build_tree, nearest_entries


def coded_in_full(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by plain loops over all parts and entries."""
    rows = sorted(rows, key=lambda r: r[0])
    points = {i: np.array([math.floor(4096 * x) for x in v]).reshape(parts, -1) for i, v, _ in rows}
    books = np.array([points[i] for i, _, _ in rows[:entries]]).swapaxes(0, 1)
    nearest = lambda: {i: [int(((book - part) ** 2).sum(axis=1).argmin()) for book, part in zip(books, p)]
                       for i, p in points.items()}
    for _ in range(rounds):
        codes = nearest()
        for part in range(parts):
            for entry in range(len(books[part])):
                own = [points[i][part] for i, code in codes.items() if code[part] == entry]
                if own:
                    books[part][entry] = np.sum(own, axis=0) // len(own)
    codes = nearest()
    error = {i: int(sum(((books[k][c] - points[i][k]) ** 2).sum() for k, c in enumerate(code))) for i, code in codes.items()}
    return {i: "".join(f"{c:02x}" for c in code) for i, code in codes.items()}, error, books


def invented(n, width, seed):
    random = np.random.default_rng(seed)
    middles = random.normal(size=(12, width))
    vectors = (middles[random.integers(0, 12, n)] + 0.2 * random.normal(size=(n, width))).astype(np.float32)
    vectors[n // 2:n // 2 + 40] = vectors[0]  # equal rows, so whole balls are points
    vectors[1:2] = vectors[0]  # two equal entries to start from
    return [(i, v.tolist(), [None, 1, 2, 1][i % 4]) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("n, width", [(900, 16), (300, 64), (5, 8), (1, 8)])
def test_report_equals_coding_in_full(spark, tmp_path, monkeypatch, n, width):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 250)
    rows = invented(n, width, n)
    odd = [(2000, None, 1), (2001, [], 1), (2002, [None] + [1.0] * (width - 1), 1), (2003, [math.nan] * width, 1),
           (2004, [math.inf] * width, 1), (2005, [1.0], 1)]
    spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, error string"
                          ).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.vector_code_report(spark, str(tmp_path)).collect()
    codes, error, books = coded_in_full(rows)
    assert {r["vec_id"]: r["code"] for r in found} == codes and len(found) == n
    assert {r["vec_id"]: r["error"] for r in found} == error
    by_label = {label: sum(error[i] for i, _, x in rows if x == label) for label in (None, 1, 2)}
    assert all(r["label_error"] == by_label[rows[r["vec_id"]][2]] for r in found)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in found} == {digest}


def test_an_empty_table_has_no_codes(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_code_report(spark, str(tmp_path)).collect() == []


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(ValueError, match="8 equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 1)], "id long, vector array<double>, label int"))


def test_balls_hold_their_points_and_own_them_whole():
    random = np.random.default_rng(1)
    points = random.integers(-3000, 3000, (2000, 6)) // 500 * 500  # many ties
    tree = Tree.unpacked(build_tree(points).packed())
    for a, b, middle, radius, total in zip(tree.start, tree.stop, tree.middle, tree.radius, tree.total):
        own = points[tree.order[a:b]]
        assert (own.sum(axis=0) == total).all()
        assert np.sqrt(((own - middle) ** 2).sum(axis=1)).max() <= radius + 1e-6
    assert sorted(tree.order) == list(range(2000))
    entries = points[[0, 1, 2, 0, 3, 4, 5]]
    found, sums, counts = nearest_entries(tree, entries)
    assert (found == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert (counts == np.bincount(found, minlength=7)).all()
    assert all((sums[e] == points[found == e].sum(axis=0)).all() for e in range(7))
