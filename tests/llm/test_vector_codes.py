"""Vector codes against a brute-force search, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from storeledger.llm.vector_codes import coded_vectors, nearest_entries, trained_codebooks, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_search_equals_brute_force():
    draw = np.random.default_rng(3)
    for entries in (1, 2, 5, 16, 40):
        for spread in (2, 5, 4000):  # small spreads give many ties and equal entries
            book, queries = draw.integers(-spread, spread, (entries, 4)), draw.integers(-spread, spread, (500, 4))
            distances = ((queries[:, None] - book[None]) ** 2).sum(axis=2)
            best, distance = nearest_entries(queries, book)
            assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def _by_hand(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    whole = np.array([[math.floor(4096 * x) for x in vectors[k]] for k in ids]).reshape(len(ids), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for number in range(rounds + 1):
        distances = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distances.argmin(axis=2)
        if number < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    members = whole[code[:, p] == e, p]
                    if len(members):
                        books[p, e] = [sum(map(int, c)) // len(members) for c in members.T]
    return books, {k: (bytes(c.astype(np.uint8)), int(d.min(axis=1).sum())) for k, c, d in zip(ids, code, distances)}


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = {k: [float(np.float32(x)) for x in draw.normal(size=8) * (1 + k % 3)] for k in range(300)}
    vectors[7] = vectors[8] = vectors[9]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [1.0, None] * 4, 1), (1003, [math.nan] * 8, 1), (1004, [math.inf] * 8, 2), (-5, [None] * 8, 1)]
    rows = [(k, v, k % 3 or None, "x") for k, v in vectors.items()] + [(*row, "x") for row in odd]
    usable = usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    books = trained_codebooks(usable, parts=4, entries=6, rounds=3)
    expected_books, expected = _by_hand(vectors, 4, 6, 3)
    assert (books == expected_books).all()
    found = coded_vectors(usable, books).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected
    assert all(r.label == (r.vec_id % 3 or None) for r in found)


def test_odd_tables(spark):
    empty = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert coded_vectors(empty, trained_codebooks(empty)).count() == 0
    # fewer vectors than entries, repeated rows, a length that isn't a multiple of the parts, and a huge component
    few = usable_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3e38], 0, ""), (1, [1.0, 2.0, 3e38], 0, ""), (2, [0.0] * 3, 0, ""), (3, [1.0], 0, "")], SCHEMA))
    found = coded_vectors(few, trained_codebooks(few, parts=2)).collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(1, 0), (1, 0), (2, 0)]
