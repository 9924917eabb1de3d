"""Packing, language, mixing, sharding, quality, archives, vectors and scores: exact checks and laws on small tables."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import language, mixing, neighbours, packing, quality, scoring, sharding, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, topic string"
#: Invented rows with nulls, an empty and a long text, repeats and a used id.
ODD = [(1, "The same words. " * 3, "en", "a", 48, "x", "y"), (1, "The same words. " * 3, "en", "a", 48, "x", "y"), (1, "other", None, None, 5, None, None),
       (None, None, None, None, None, None, None), (2, "", "en", "a", 0, "x", "y"), (3, "word  \n<|endoftext|> don't " * 4000, "en", "b", 1, "x", "y")]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


# ------------------------------------------------------------------ packing

def test_pieces_hold_the_tokens_of_whole_texts(odd, spark, sf001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = odd.select("doc_id", "text").unionByName(tables.read_table(spark, sf001, "documents").select("doc_id", "text").limit(300))
    want = Counter()
    for r in rows.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids), 2048), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[r.doc_id, piece, a, b - a, zlib.crc32(np.asarray(ids[a:b], "<u4").tobytes())] += 1
    found = packing.pack_documents(rows).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    check_sequences(found, 2048)


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        place = 0
        for offset, length in sorted(members):
            assert offset == place
            place += length
        assert place <= capacity
    return len(sequences)


def test_packing_is_near_the_least_number(spark):
    rng = random.Random(5)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n, 5, 5) for i, n in enumerate(lengths)], "id long, length long, sequence_id long, offset long")
    # Small blocks make several levels of repacking.
    rows = packing.pack(pieces, capacity=100, block_pieces=400).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    assert check_sequences(rows, 100) <= 1.03 * sum(lengths) / 100 + 1


def test_crossover_keeps_every_document_once():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 200)
    a, b = (np.full(200, -1) for _ in range(2))
    packing.best_fit(np.arange(200), lengths, a, 100)
    packing.best_fit(np.arange(0, 200, 2), lengths, b, 100)
    packing.best_fit(np.arange(1, 200, 2), lengths, b, 100)
    child = packing.crossover(a, b, lengths, 100, rng)
    assert (child >= 0).all() and np.bincount(child, weights=lengths).max() <= 100


def test_best_packing_comes_from_crossovers(monkeypatch):
    lengths = np.random.default_rng(2).integers(1, 900, 1000)
    children, starts, crossover, best_fit = [], [], packing.crossover, packing.best_fit

    def start(pieces, lengths, packed, capacity, longest_first=True):
        best_fit(pieces, lengths, packed, capacity, longest_first)
        if not longest_first:
            starts.append(packed.max() + 1)

    monkeypatch.setattr(packing, "crossover", lambda *args: children.append(crossover(*args)) or children[-1])
    monkeypatch.setattr(packing, "best_fit", start)
    found, _ = packing.evolve(lengths, [], 2048, 4, 40, np.random.default_rng(3))
    assert any(found[0] is child for child in children)
    assert found[0].max() + 1 < min(starts) and found[0].max() + 1 <= -(-lengths.sum() // 2048) + 1


def test_packing_an_empty_table(empty):
    assert packing.pack_documents(empty).count() == 0


# ----------------------------------------------------------------- language

def test_held_out_languages(spark, sf001):
    rows = tables.read_table(spark, sf001, "documents").join(
        language.document_languages(spark, sf001).where("held_out"), "doc_id").where("lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_every_language_is_learned(spark):
    rng = random.Random(2)
    # Made-up languages, each with an alphabet of its own; one has many copies of few texts.
    rows = []
    for i in range(230):
        letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 6)
        rows += [("".join(rng.choice(letters) for _ in range(80)), f"l{i}") for _ in range(2 if i else 3)] * (1 if i else 3000)
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {f"l{i}" for i in range(230)}
    assert model.predict(pa.array([t for t, _ in rows[-400:]]))[0] == [lang for _, lang in rows[-400:]]


def test_language_of_odd_texts(odd, empty, spark, sf001):
    model = spark.sparkContext.broadcast(language.fit(tables.read_table(spark, sf001, "documents")))
    texts = ["123 456", None, "", "!?", "Привет, как у тебя дела сегодня вечером", "the and of that this with from they are"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(language.identify(F.col("text"), model).alias("x")).collect()
    assert [r.x.lang for r in rows[:4]] == ["und"] * 4
    assert [r.x.accepted for r in rows] == [False] * 5 + [True]
    nothing = spark.sparkContext.broadcast(language.fit(empty))
    assert {r.x.lang for r in odd.select(language.identify(F.col("text"), nothing).alias("x")).collect()} == {"und"}


# ------------------------------------------------------- mixing and sharding

def test_raking_meets_all_margins(spark):
    rng = random.Random(2)
    cells = spark.createDataFrame([(s, g, t, float(rng.randint(200, 1000))) for s in "abc" for g in "xy" for t in "pq"],
                                  "source string, lang string, topic string, supply double")
    shares = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"p": 0.45, "q": 0.55}}
    targets = {m: spark.createDataFrame(list(s.items()), "value string, share double") for m, s in shares.items()}
    rows = mixing.rake(cells, targets, budget=1500.0, tolerance=1e-6).collect()
    assert all(0 <= r.weight <= r.supply + 1e-9 for r in rows)
    for margin, wanted in shares.items():
        for value, share in wanted.items():
            assert abs(sum(r.weight for r in rows if r[margin] == value) - share * 1500) < 1


@pytest.mark.parametrize("task_cells", [0, mixing.TASK_CELLS])
def test_raking_equals_scaling_an_array(spark, task_cells):
    rng = np.random.default_rng(3)
    supply = rng.integers(500, 900, (3, 2, 4)).astype(float)
    shares = [rng.dirichlet([30] * n) for n in supply.shape]
    weight = supply * 2000 / supply.sum()
    for _ in range(200):
        for axis, share in enumerate(shares):
            others = tuple(i for i in range(3) if i != axis)
            weight = weight * np.expand_dims(share * 2000 / weight.sum(others), others)
    assert (weight < supply).all()
    cells = spark.createDataFrame([(*map(str, at), float(n)) for at, n in np.ndenumerate(supply)], "source string, lang string, topic string, supply double")
    targets = {m: spark.createDataFrame([(str(i), float(x)) for i, x in enumerate(s)], "value string, share double") for m, s in zip(mixing.MARGINS, shares)}
    for r in mixing.rake(cells, targets, budget=2000.0, tolerance=1e-9, task_cells=task_cells).collect():
        assert r.weight == pytest.approx(weight[int(r.source), int(r.lang), int(r.topic)], abs=1e-4)


def test_topics_follow_the_words(spark):
    rng = random.Random(4)
    words = [["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(60)] for _ in range(3)]
    rows = [(i, " ".join(rng.choices(words[i % 3], k=40)), "x") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, topic_words string")
    found = mixing.with_topics(documents, mixing.learn_topics(documents)).collect()
    # No topic mixes texts of different words.
    assert len({(r.doc_id % 3, r.topic) for r in found}) == len({r.topic for r in found}) >= 3 and found[0].topic_words == "x"


def test_mixing_odd_and_empty_tables(odd, empty):
    rows = mixing.mix(odd, keep=1.0, exponent=1.0)
    assert rows.count() == len(ODD) and set(rows.columns) == set(odd.columns) | {"tokens", "probability"}
    assert mixing.mix(empty).count() == 0


def test_shards_grow_by_taking_rows_only_into_the_new_one(spark, odd, empty):
    records = spark.range(20000).withColumnRenamed("id", "doc_id")
    rows = sharding.shard_records(records, [1.0, 2.0, 1.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[1] - 10000) < 500 and abs(sum(r.grown_shard == 3 for r in rows) - 4000) < 400
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    again = sharding.shard_records(odd, [1.0] * 4).collect()
    assert len(again) == len(ODD) and len({(r.shard, r.slot) for r in again}) == len(ODD)
    assert sharding.shard_records(empty, [1.0]).count() == 0


# ------------------------------------------------------------------ quality

def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_plain_python(spark, odd, sf001):
    extra = [(9, t) for t in ("a\nb\na\n\n \n \nb", "\n\n", "a b c d e f a b c d e", "é é é ü\ne\r\ne\r", "x\n", "\nx\nx")]
    documents = odd.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string")).unionByName(
        tables.read_table(spark, sf001, "documents").select("doc_id", "text").limit(400))
    ratios = quality.fit(documents, documents.limit(50))
    found = Counter((r.doc_id, *(r[c] for c in quality.COUNTS)) for r in quality.judge(documents, ratios).collect())
    assert found == Counter((r.doc_id, *plain_counts(r.text)) for r in documents.collect())


def test_quality_keeps_good_and_drops_bad_documents(spark, sf001):
    rows = quality.document_quality(spark, sf001).join(tables.read_table(spark, sf001, "labels"), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)


# ----------------------------------------------------------------- archives

def test_archives_return_every_page(spark):
    page = "<p>made-up page</p>" * 100
    pages = [(1, "http://a/1", page), (7, "http://a/7", page), (3, None, page), (4, "http://a/4", "short"), (5, "u", "short"), (6, "u", None),
             (None, None, "é\r\n\r\n" * 400)]
    archives = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == len(pages) and not any(r.error for r in rows.values())
    for page_id, _, html in pages:
        r = rows[f"urn:page:{'' if page_id is None else page_id}"]
        assert r.payload_bytes == len((html or "").encode())
        if page_id in (1, 3):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:7", None)
        else:
            assert r.record_type == "response" and bytes(r.payload) == (html or "").encode()


def test_damaged_archives_are_reported(spark, sf001):
    archive = warc.archive_pages(tables.read_table(spark, sf001, "pages").coalesce(1)).first()
    content = bytes(archive.content)
    dictionary, start = warc.read_dictionary(memoryview(content))
    assert dictionary and start == len(dictionary) + 8
    # Deliberately broken for the test: cut short, and not an archive at all.
    broken = spark.createDataFrame([("cut", content[:-20]), ("text", b"plain text"), ("none", None)], "path string, content binary")
    rows = warc.read_archives(broken).collect()
    assert {r.path for r in rows if r.error} == {"cut", "text"} and sum(r.error is None for r in rows) > 10


def test_damaged_frames_hide_no_other_record(spark):
    pages = [(i, f"http://a/{i}", f"page {i} " + "".join(random.Random(i).choices("abcdefgh", k=300))) for i in range(40)]
    archive = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).first()
    content = bytearray(archive.content)
    start = warc.read_dictionary(memoryview(bytes(content)))[1]
    places = [m.start() for m in re.finditer(re.escape(warc.FRAME_MAGIC), content) if m.start() >= start]
    assert len(places) == 40
    # Deliberately broken for the test: the first frame's mark, the length of a block, and bytes within the last frame.
    content[places[0]] ^= 255
    content[places[7] + 4:places[7] + 16] = b"\xff" * 12
    content[places[39] + 60:places[39] + 70] = b"\x00" * 10
    rows = warc.read_archives(spark.createDataFrame([("a", bytes(content))], "path string, content binary")).collect()
    assert [r.number for r in rows] == list(range(40))
    assert [r.number for r in rows if r.error] == [0, 7, 39] and len({r.record_id for r in rows if not r.error}) == 37


def test_records_are_validated():
    good = warc.record("urn:page:1", "http://a", 2, "da4b9237bacccdf19c0760cab7aec4a8359010b0", b"2", None).replace(b"Content-Length: 2", b"Content-Length: 1")
    assert warc.parse_record(good)["payload"] == b"2"
    for bad in (good[:-1], good.replace(b"WARC-Date", b"Date"), good.replace(b"sha1:da", b"sha1:ab"), b"GET / HTTP/1.1\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


# ------------------------------------------------------------------ vectors

def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 32))
    vectors = np.concatenate([c + s * rng.standard_normal((40, 32)) for c, s in zip(centres, np.linspace(0.02, 0.4, 30))]) * 3
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [1.0, None] * 16), (5003, [float("nan")] * 32), (5004, [float("inf")] * 32), (5005, [1.0]), (5006, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    results = []
    for rows in (neighbours.ROWS, 8):  # small blocks split the buckets
        results.append({r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.similar_vectors(table, rows=rows).collect()})
    assert results[0] == results[1] and len(results[0]) == len(vectors) + len(odd)
    assert all(results[0][i] == (0, i, True) for i, _ in odd)
    found = np.array([results[0][i][0] for i in range(len(vectors))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.99 * links.sum() > 0


def test_many_equal_vectors_and_repeated_ids(spark):
    near = [1.0] * 15 + [1.2]
    rows = [(i, [1.0] * 16) for i in range(12000)] + [(3, near), (3, near), (20000, [0.0, -0.0] * 7 + [1.0, 0.0]), (20001, [0.0] * 14 + [1.0, -0.0]), (None, [2.0, -2.0] * 8)]
    found = neighbours.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    counts = Counter((r.n_links, r.component_id) for r in found)
    assert counts == {(12001, 0): 12002, (1, 20000): 2, (0, None): 1}
    assert neighbours.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_buckets_stay_small_as_tables_grow():
    for n in (1, 1000, 10**6, 10**9):
        count, projections = neighbours.choose_tables(n, 0.95)
        assert n * neighbours.agreement(math.sqrt(2), neighbours.WIDTH)**projections <= neighbours.STRANGERS
        assert 1 - (1 - neighbours.agreement(math.sqrt(0.1), neighbours.WIDTH)**projections)**count >= neighbours.RECALL


# ------------------------------------------------------------------- scores

def backoff_scores(rows, order, prior):
    """The same smoothed model in plain Python, by recursion over shorter contexts."""
    cut = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    counts = Counter()
    for _, text, learned in rows:
        if learned:
            words = cut(text)
            counts.update(tuple(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    total = sum(c for g, c in counts.items() if len(g) == 1)
    types = sum(len(g) == 1 for g in counts)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (types + 1))
        return (counts[gram] + prior * probability(gram[1:])) / (counts[gram[:-1]] + prior)

    for doc_id, text, _ in rows:
        words = cut(text)
        yield (doc_id, len(words), sum(counts[w,] > 0 for w in words), sum(math.log10(probability((w,))) for w in words),
               sum(math.log10(probability(tuple(words[max(0, i + 1 - order):i + 1]))) for i in range(len(words))))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_recursion(spark, order):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice("a b c d e F g").upper() if rng.random() < 0.2 else rng.choice("abcdefgh") for _ in range(rng.randint(0, 60))), i % 4 != 0)
            for i in range(60)] + [(90, None, True), (90, "a b", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    found = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score)
                   for r in scoring.score_texts(table, order=order, prior=2.0, block_bytes=700).collect())
    want = sorted(backoff_scores(rows, order, 2.0))
    assert len(found) == len(want)
    for a, b in zip(found, want):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], abs=1e-6)


def test_automaton_has_states_and_failure_arcs():
    # Words 0 and 1 and the end 2 in two texts, "0 1 end" and "1 0 end"; of the pairs, training has seen "0 1" (3) only.
    first, item = np.array([0, 3, 6]), np.array([[0, 1, 2, 1, 0, 2], [7, 3, 4, 7, 5, 6]])
    totals = np.array([4, 4, 4, 2, 0, 0, 0, 0])
    a = scoring.build_automaton(first, item, totals, 12, 3, 4.0)
    assert a.failure.tolist() == [0, 0, 0, 0] and np.allclose(a.failure_weight[1:], math.log10(0.5))
    assert a.arcs[:-1].tolist() == [0, 1, 2, 8 + 1] and a.target.tolist() == [1, 2, 3, 2]
    single = math.log10(4.5 / 14)
    pair = math.log10((2 + 4 * 4.5 / 14) / 8)
    assert np.allclose(scoring.traverse(a, first, item[0]), [single + pair + math.log10(0.5) + single, 3 * single + 2 * math.log10(0.5)])


def test_scoring_without_texts(spark):
    table = "doc_id long, text string, learned boolean"
    assert scoring.score_texts(spark.createDataFrame([], table)).count() == 0
    row = scoring.score_texts(spark.createDataFrame([(1, "never seen", False)], table)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
