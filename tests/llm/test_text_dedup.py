"""Near copies and repeated passages against brute force on small invented texts."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from bookingscope.llm import jaccard, suffixes

SCHEMA = "doc_id long, text string, lang string, removed int"


def invented_texts(seed=3):
    """Made-up documents: copies, near copies, shared passages, short, empty, null and repetitive texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [prose(rng.randint(20, 300)) for _ in range(20)]
    texts += [texts[0], texts[0], texts[1] + " end"]
    for i in range(12):  # a group whose members are near but not all within the limit of each other
        parts = texts[2].split(" ")
        for _ in range(i % 4):
            parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    passage = prose(60)
    texts += [prose(30) + passage + prose(30), passage + prose(5), prose(5) + passage]
    texts += ["", None, "  \n", "one two", "one two", "x" * 500, "ab" * 300, prose(20000), "\t".join(["same line"] * 80)]
    rows = [(i, t, "xx", 1) for i, t in enumerate(texts)]
    return rows + [rows[5], (3, "another text under a used id " + prose(20), None, None), (None, prose(40), None, None)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def linked(rows):
    sets = [shingles(r[1]) for r in rows]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    return links


def test_near_copies_match_all_pairs(spark):
    rows = invented_texts()
    links = linked(rows)
    labels = {}
    for i in range(len(rows)):
        found, front = {i}, [i]
        while front:
            front = [k for j in front for k in links[j] if k not in found and not found.add(k)]
        labels[i] = min((rows[j][0] for j in found if rows[j][0] is not None), default=None)
    want = Counter((rows[i][0], labels[i], len(links[i])) for i in range(len(rows)))
    documents = spark.createDataFrame(rows, SCHEMA)
    # Small tasks cut the large group into blocks; the result must not depend on it.
    for task_words in (jaccard.TASK_WORDS, 700):
        found = jaccard.similar_documents(documents, task_words=task_words).collect()
        assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == want


def test_one_of_each_class_stays(spark):
    rows = invented_texts()
    kept = jaccard.drop_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert kept[0].asDict().keys() == {"doc_id", "text", "lang", "removed"}
    links = linked(rows)
    groups, seen = 0, set()
    for i in range(len(rows)):
        if i not in seen:
            groups += 1
            front = [i]
            seen.add(i)
            while front:
                front = [k for j in front for k in links[j] if k not in seen and not seen.add(k)]
    assert len(kept) == groups
    assert jaccard.drop_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_banding_reaches_recall():
    bands, rows = jaccard.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= 256


def cut(texts, window):
    """Remaining text, removed bytes and runs of each text, by counting every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        covered = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                covered[i:i + window] = [True] * window
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        yield bytes(b for b, c in zip(d, covered) if not c), sum(covered), runs


def test_repeats_match_counting_every_window(spark):
    rows = invented_texts()
    want = Counter((r[0], kept, n, runs) for r, (kept, n, runs) in zip(rows, cut([r[1] for r in rows], 200)))
    found = suffixes.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "lang", "removed", "kept"}
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed), len(r.removed)) for r in found) == want
    assert suffixes.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_do_not_depend_on_task_size(spark):
    rows = [(i, t) for i, (_, t, _, _) in enumerate(invented_texts())]
    texts = spark.createDataFrame([(k, t or "") for k, t in rows], "key long, text string")
    covered = []
    for task_bytes in (suffixes.TASK_BYTES, 2000):
        spans = defaultdict(set)
        for s in suffixes.repeated_spans(texts, task_bytes=task_bytes).collect():
            spans[s.key].update(range(s.start, s.end))
        covered.append(dict(spans))
    assert covered[0] == covered[1] and covered[0]


def test_copies_of_a_text_reach_a_task_once(spark, monkeypatch):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(260)
    # Made-up texts: many copies of one, which shares a passage with another.
    common, other = prose(300) + passage + prose(300), prose(100) + passage + prose(100)
    compare = suffixes.compare_regions

    def compare_once(window):
        run = compare(window)

        def checked(table):
            regions = table["region"].to_pylist()
            assert len(regions) == len(set(regions)), "a region came more than once"
            return run(table)
        return checked

    monkeypatch.setattr(suffixes, "compare_regions", compare_once)
    rows = [(i, common) for i in range(60)] + [(60, other)]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    want = Counter((r[0], kept, n) for r, (kept, n, _) in zip(rows, cut([r[1] for r in rows], 200)))
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in found) == want


def test_memory_does_not_grow_with_the_anchors_of_a_task():
    """Random bytes; the two regions of each anchor share their first 1,000."""
    rng, peaks = np.random.default_rng(5), []
    for anchors in (16, 64):
        shared = [rng.bytes(1000) for _ in range(anchors)]
        n = 2 * anchors
        table = pa.table({"task": [0] * n, "anchor": [*range(anchors)] * 2, "region": range(n), "key": range(n), "start": [7] * n,
                          "bytes": [s + rng.bytes(30_000) for s in shared * 2]})
        tracemalloc.start()
        found = suffixes.compare_regions(200)(table)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sorted(tuple(r.values()) for r in found.to_pylist()) == [(i, 7, 1007) for i in range(n)]
    assert peaks[1] < 1.2 * peaks[0]


def test_suffix_buckets_find_repeated_windows():
    import numpy as np

    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 60))) for _ in range(40)]
    for window in (3, 8, 11, 20):
        ends = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
        found = suffixes.repeated_windows(np.frombuffer(b"".join(texts), np.uint8), ends, window)
        seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
        want = [i + window <= len(t) and seen[t[i:i + window]] > 1 for t in texts for i in range(len(t))]
        assert found.tolist() == want


def test_digest_of_kept_text(spark):
    row = suffixes.remove_repeats(spark.createDataFrame([(1, "é" * 300), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert bytes(row[0].kept) == b"" and hashlib.sha256(bytes(row[1].kept)).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_chains_are_compared_band_by_band(spark, monkeypatch):
    """A made-up chain in which each text is like the next ones only; its ends have nothing in common."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(2000)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100]), "xx", 1) for i in range(300)] + [(1000, " ".join(words[:100]), "xx", 1)]
    links = linked(rows)
    dealt = []
    deal = jaccard.deal
    monkeypatch.setattr(jaccard, "TASK_TEXTS", 50)
    monkeypatch.setattr(jaccard, "deal", lambda members, *rest: dealt.append(members.agg({"turn": "max"}).first()[0]) or deal(members, *rest))
    found = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA), recall=0.9999).collect()
    assert dealt[0] > 0
    assert {r.doc_id: r.n_links for r in found} == {r[0]: len(links[i]) for i, r in enumerate(rows)}


def test_many_short_near_copies(spark):
    """Thousands of made-up near copies of 60 words: more than one block of texts, few words."""
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)]
    rows = [(i, " ".join([*base[:-1], f"end{i}"]), "xx", 1) for i in range(3000)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 2999)}
