import numpy as np
import pytest

from ledgerlake.llm import vector_codes
from ledgerlake.llm.vector_codes import Node, Settings


def plain_nearest(vectors, book):
    codes, errors = [], []
    for v in vectors.tolist():
        apart = [sum((a - b) ** 2 for a, b in zip(v, e)) for e in book.tolist()]
        codes.append(apart.index(min(apart)))
        errors.append(min(apart))
    return codes, errors


@pytest.mark.parametrize("size, width, spread", [(1, 3, 9), (40, 2, 3), (256, 4, 50), (200, 1, 4), (150, 16, 2**20), (90, 0, 1)])
def test_tree_finds_the_first_of_the_nearest_entries(size, width, spread):
    rng = np.random.default_rng(size)
    book, vectors = rng.integers(-spread, spread, (size, width)), rng.integers(-spread, spread, (300, width))
    vectors = np.concatenate([vectors, book[:20]])  # some lie on an entry
    codes, errors = vector_codes.nearest(Node(book, np.arange(size)), vectors)
    assert (codes.tolist(), errors.tolist()) == plain_nearest(vectors, book)


def plain_compress(rows, s):
    kept = sorted((k is None, k, v) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v))
    whole = np.array([[int(np.floor(x * s.scale)) for x in v] for _, _, v in kept])
    parts, books = np.array_split(whole, s.parts, axis=1), []
    for part in parts:
        book = part[:s.entries].copy()
        for _ in range(s.rounds):
            codes = np.array(plain_nearest(part, book)[0])
            for e in set(codes.tolist()):
                book[e] = [sum(column) // len(column) for column in zip(*part[codes == e].tolist())]
        books.append(book)
    found = [plain_nearest(p, b) for p, b in zip(parts, books)]
    return {k: ([f[0][i] for f in found], sum(f[1][i] for f in found)) for i, (_, k, _) in enumerate(kept)}, books


def test_codes_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(i % 5, 1, 10)]) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0, None] + [0.0] * 8), (403, [float("nan")] * 10), (404, [float("-inf")] * 10),
             (405, rows[7][1]), (None, rows[8][1])]
    df = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], "vec_id long, embedding array<float>, label string, error int").repartition(5)
    settings = Settings(parts=4, entries=24, rounds=3)
    found, books = vector_codes.compress(df, settings)
    want, want_books = plain_compress(rows, settings)
    assert found.columns == ["vec_id", "label", "codes", "error"]
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == want
    assert all((a == b).all() for a, b in zip(books, want_books))


def test_repeated_keys_other_lengths_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    found, _ = vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0]), (3, [1e30, 0.0])], schema))
    assert [(r.vec_id, r.codes, r.error) for r in found.collect()] == [(1, [0, 0, 0, 0], 0)] * 2
    found, books = vector_codes.compress(spark.createDataFrame([(1, None)], schema))
    assert found.collect() == [] and found.columns == ["vec_id", "codes", "error"] and books == []
