"""Every stage of the corpus pipeline on odd rows, and what the stages do to texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bookingscope.llm import suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, topic string, removed string, sequence_id long"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_documents():
    """Made-up documents: null in every column, empty, blank and very long texts, copies, and columns that the stages name too."""
    rng = random.Random(5)
    rows = [(i, prose(rng, 60), "xx", "web", 1, "t", "r", 7) for i in range(30)]
    rows += [(100, None, "xx", "web", 0, None, None, None), (101, "", "xx", "web", 0, None, None, None), (102, " \n", None, None, None, None, None, None),
             (None, prose(rng, 60), None, None, None, None, None, None), (103, prose(rng, 20000), "xx", "web", 1, "t", "r", 7)]
    return rows + [rows[0], rows[0], (104, rows[1][1], "xx", "web", 1, "t", "r", 7)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_documents(spark, name, stage):
    rows = odd_documents()
    found = stage(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert found.schema.names == [c.split()[0] for c in SCHEMA.split(", ")]
    texts = {r.text for r in found.collect()}
    if name != "mixing to target weights":  # it samples
        alone = [r[1] for r in rows[2:30] + rows[33:35]]
        assert texts >= set(alone)
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_one_copy_stays(spark):
    found = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(odd_documents(), SCHEMA), "")
    texts = [r.text for r in found.where(r"text rlike '\\S'").collect()]
    assert len(texts) == len(set(texts))


def test_cut_texts_stay_readable(spark):
    rng = random.Random(6)
    passage = "ééé" + prose(rng, 60) + "€€"
    before, after = "� one mark€", "ö one � more"
    rows = [(1, before + passage + after, "xx", "web", 1), (2, prose(rng, 9) + passage + prose(rng, 9), "xx", "web", 1), (3, "plain � text", "xx", "web", 1)]
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), "").collect()}
    assert found[1].text == before + " " + after and found[1].n_chars == len(found[1].text)
    assert found[3].text == "plain � text"


def test_split_characters_go(spark):
    text = "a€😀é b"
    data = text.encode()
    spans = spark.createDataFrame([(a, b) for a in range(1, 10) for b in range(a + 1, 11)], "start int, end int")
    found = spans.select("start", "end", suffixes.remaining_text(F.lit(text), F.array(F.struct("start", "end"))).alias("text")).collect()
    assert len(found) == 45
    for r in found:
        parts = data[:r.start].decode(errors="ignore"), data[r.end:].decode(errors="ignore")
        assert r.text == " ".join(p for p in parts if p)
