"""Vector codes against arithmetic on Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from thermoline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double, place int"
NAN, INFINITE = float("nan"), float("inf")


def _rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(32)], rng.choice([0, 1, None])) for i in range(300)]
    rows += [(i, rows[7][1], 1) for i in range(300, 420)]  # a common vector: ties
    rows += [(500, None, 1), (-3, [None] * 32, 1), (-2, [NAN] * 32, 0), (501, [0.5] * 31 + [-INFINITE], None)]
    return [(*row, "x", 0.5, 1) for row in rows]


def _expected(rows: list[tuple]) -> set[tuple]:
    kept = sorted((i, v, label) for i, v, label, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    parts = [[[math.floor(256 * float(np.float32(x))) for x in v[p : p + 2]] for p in range(0, 32, 2)] for _, v, _ in kept]
    books = [[own[p] for own in parts[:64]] for p in range(16)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(2):
        moved = []
        for p, book in enumerate(books):
            members: dict[int, list] = {}
            for own in parts:
                members.setdefault(nearest(own[p], book)[1], []).append(own[p])
            moved.append([[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)])
        books = moved
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [[nearest(part, book) for part, book in zip(own, books)] for own in parts]
    errors = [sum(error for error, _ in own) for own in found]
    by_label = {label: sum(e for e, (_, _, other) in zip(errors, kept) if other == label) for _, _, label in kept}
    return {
        (i, "".join(f"{code:02x}" for _, code in own), error, by_label[label], digest)
        for (i, _, label), own, error in zip(kept, found, errors)
    }


def test_codes_equal_plain_integer_arithmetic(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = vector_codes.compress_vectors(spark, str(tmp_path)).collect()
    assert len(result) == 420
    assert {tuple(row) for row in result} == _expected(rows)


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**29), 2**29, (20, 7)), rng.integers(-(2**29), 2**29, (7, 5))
    a[0], b[:, 0] = -(2**29), -(2**29)
    assert (vector_codes.exact_product(a, b) == a.astype(object) @ b.astype(object)).all()


def test_odd_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compress_vectors(spark, str(tmp_path)).collect() == []
    ragged = spark.createDataFrame([(1, [0.1] * 16, 1), (2, [0.2] * 15, 1), (3, [], None), (3, [0.1] * 16, None)], "vec_id long, embedding array<float>, label int")
    coded = vector_codes.encode(ragged, vector_codes.fit_codebooks(ragged))
    assert sorted((r["vec_id"], r["code"] is None, r["error"] or 0) for r in coded.collect()) == [(1, False, 0), (2, True, 0), (3, False, 0), (3, True, 0)]
