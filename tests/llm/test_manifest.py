"""The Merkle manifest against a plain recursion, on small tables and on the documents."""

import ast
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a list of digests, and each one's siblings with its place, level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 8 * 8:place // 8 * 8 + 8]
            proofs[i].append((place % 8, run))
        level = [sha(*level[i:i + 8]) for i in range(0, len(level), 8)]
        at = [place // 8 for place in at]
    return level[0], proofs


def plain_manifest(rows):
    """Per (group, key, leaf): subroot, root and proof."""
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    return root, sorted((str(g), str(key if known else None), leaf, trees[g][0], str(proof + above[i]))
                        for i, g in enumerate(order) for (known, key, leaf), proof in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 3}, {"a": 9, "é": 1, None: 65, "z": 8}, {f"g{i}": i % 4 + 1 for i in range(70)}, {"a": 700, "b": 20}])
def test_proofs_equal_a_plain_recursion(spark, sizes):
    rows = [(g, i // 2 if i % 7 else None, sha(str(g), str(i // 3))) for g, n in sizes.items() for i in range(n)]
    found = manifest.build(spark.createDataFrame([(*r, "x", "y") for r in rows], "lang string, doc_id long, leaf string, proof string, place string"))
    root, want = plain_manifest(rows)
    got = found.rows.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert found.root == root and {r.folded for r in got} == {root} and {r.place for r in got} == {"y"}
    assert sorted((str(r.lang), str(r.doc_id), r.leaf, r.subroot, str([(s.place, s.run) for s in r.proof])) for r in got) == want


def test_a_manifest_of_nothing(spark):
    found = manifest.build(spark.createDataFrame([], "lang string, doc_id long, leaf string"))
    assert found.root is None and found.rows.count() == 0


def test_changed_documents_are_found_out(spark, sf001):
    def field(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    rows = tables.read_table(spark, sf001, "documents").collect()
    leaf = {r.doc_id: sha(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text))) for r in rows}
    root, want = plain_manifest([(r.lang, r.doc_id, leaf[r.doc_id]) for r in rows])
    proofs = {int(key): ast.literal_eval(proof) for _, key, _, _, proof in want}
    found = {r.doc_id: r for r in manifest.proven_documents(spark, sf001).collect()}
    assert found.keys() == leaf.keys()
    for r in rows:
        got = found[r.doc_id]
        beside = [d for place, run in proofs[r.doc_id] for i, d in enumerate(run) if i != place]
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None and any("A" <= c <= "Z" for c in r.text)
        assert (got.leaf, got.root, got.proof_sha256, got.verified) == (leaf[r.doc_id], root, sha(*beside), not changed)
