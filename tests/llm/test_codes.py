"""Vector codes against plain loops that compare every part with every entry."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from bookingscope import tables
from bookingscope.llm import codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error, label_error) of all usable rows, and the codebooks' digest."""
    rows = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in rows]
    books = [[cut[i][p] for i in range(min(entries, len(rows)))] for p in range(parts)]

    def assign(p, part):
        return min((sum((a - b)**2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for v in cut:
            for p in range(parts):
                members[p][assign(p, v[p])[1]].append(v[p])
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members[p], books[p])] for p in range(parts)]
    found = [[assign(p, v[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    totals = Counter()
    for (*_, label), e in zip(rows, errors):
        totals[label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return Counter((i, "".join(f"{k:02x}" for _, k in f), e, totals[label]) for (i, _, label), f, e in zip(rows, found, errors)), digest


def test_codes_equal_a_plain_search(spark, sf001):
    rows = [(r.vec_id, r.embedding, r.label) for r in tables.read_table(spark, sf001, "embeddings").collect()]
    want, digest = plain_codes(rows)
    found = codes.coded_embeddings(spark, sf001).collect()
    assert Counter((r.vec_id, r.code, r.error, r.label_error) for r in found) == want and {r.codebooks_sha256 for r in found} == {digest}


def test_search_with_ties_and_far_sums():
    rng = np.random.default_rng(3)
    for spread in (2, 50, codes.LARGEST):
        entries, parts = rng.integers(-spread, spread + 1, (16, 8)), rng.integers(-spread, spread + 1, (500, 8))
        entries[5] = entries[2]
        distances = ((parts[:, None] - entries[None])**2).sum(2)
        index, best = codes.nearest(parts, entries)
        assert (index == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    # Made up: nulls, unusable components, another length, repeats, zeros and a null id.
    rows = [(1, [0.5] * 8, None, "a"), (1, [0.5] * 8, None, "b"), (None, [-0.3] * 8, 2, None), (2, None, 1, "c"), (3, [0.1] * 7 + [None], 1, "c"), (4, [nan] * 8, 1, "c"),
            (5, [0.2] * 7 + [-inf], 1, "c"), (6, [0.0] * 8, 1, "c"), (7, [], 1, "c"), (8, [1e30] * 8, 1, "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, digest = plain_codes([(i, [float(np.float32(x)) for x in v], label) for i, v, label, _ in rows if i in (1, None, 6)])
    found = codes.coded_embeddings(spark, str(tmp_path)).collect()
    assert Counter((r.vec_id, r.code, r.error, r.label_error) for r in found) == want and {r.codebooks_sha256 for r in found} == {digest}
    short = codes.scaled_vectors(spark.createDataFrame([(9, [0.5] * 8), (10, [0.5] * 8), (11, [0.5] * 16)], "vec_id long, embedding array<double>"))
    assert sorted(r.vec_id for r in short.collect()) == [9, 10]


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert codes.coded_embeddings(spark, str(tmp_path)).count() == 0


def test_decoded_vectors_are_as_far_as_the_error_says(spark, sf001):
    vectors = codes.scaled_vectors(tables.read_table(spark, sf001, "embeddings"))
    books = codes.fit(vectors, rounds=2)
    rows = codes.encode(vectors, books).join(vectors.select("vec_id", "vector"), "vec_id").collect()
    back = codes.decode([r.code for r in rows], books) * 4096
    assert ((back - np.array([r.vector for r in rows]))**2).sum(1).round().astype(int).tolist() == [r.error for r in rows]


def test_lengths_that_do_not_divide(spark):
    with pytest.raises(ValueError):
        codes.scaled_vectors(spark.createDataFrame([(1, [0.5] * 9)], "vec_id long, embedding array<double>"))
