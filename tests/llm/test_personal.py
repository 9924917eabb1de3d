"""Personal data: strict spans against Python's matcher, and added spans on held-out made-up forms."""

import hashlib
import re
from collections import Counter

import pytest

from bookingscope import tables
from bookingscope.llm import personal

#: The strict rules in their plain form.
RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
#: Made-up texts with all kinds of matches, failing ones and odd characters around them.
TEXTS = [None, "", "no data", "a@b.c a.b@c-d.e.f_x@y.z.", "ä😀 mail me@host.org, 10.0.0.1 and 256.1.1.1 or 1.2.3.4.5.6.7.8 0010.000.0255.1", "4111 1111 1111 1111 4111-1111-1111-1112",
         "4111111111111111 5", "+1 (377) 555-0271 +49 30 1234 +123 ++4930123456789 ", "@@ a@ @b.c x@y", "9" * 40 + "." + "1." * 50, "\n\t+1.2.3.4.5.6.7.8.9)(", "me@host.org" * 3]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")) or kind == "phone" and 9 <= len(digits) <= 15 \
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits):
                out.append((kind, m.start(), m.end()))
    return out


@pytest.fixture(scope="module")
def judge(spark, sf001):
    return personal.fit(personal.spans(tables.read_table(spark, sf001, "documents")))


def test_strict_spans_of_odd_texts(spark, judge):
    rows = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "a@b.c", "x", 1)] * 2, "doc_id long, text string, kind string, row int")
    found = personal.personal_data(rows, judge).collect()
    assert Counter((r.doc_id, tuple(tuple(s)[:3] for s in r.spans if s.strict)) for r in found) == Counter((r.doc_id, tuple(plain_spans(r.text))) for r in rows.collect())


def test_documents_keep_their_strict_spans(spark, sf001):
    want = {r.doc_id: plain_spans(r.text) for r in tables.read_table(spark, sf001, "documents").collect()}
    found = {r.doc_id: r for r in personal.document_personal_data(spark, sf001).collect()}
    assert found.keys() == want.keys()
    for doc_id, spans in want.items():
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        got = found[doc_id]
        assert got.base_sha256 == hashlib.sha256(text.encode()).hexdigest() and set(filter(None, text.split(","))) <= set(got.spans.split(","))
        assert [got.n_email, got.n_ip, got.n_card, got.n_phone] == [sum(k == kind for k, *_ in spans) for kind in RULES]


def test_unusual_forms_are_added_and_plain_numbers_are_not(spark, judge):
    # All made up for this test.
    private = ["write to jo.smith [at] example [dot] org today", "address 192[.]168[.]7[.]20 was blocked", "card 4111.1111.1111.1111 was charged", "call (212) 555-0199 now",
               "bei anna@bücher.example melden"]
    public = ["in 2019-2021 it grew", "on 2021-03-04 it rained", "a total of 1,234,567 people", "ISBN 978-3-16-148410-0 is a book", "4111.1111.1111.1112 is no card", "1, 2, 3, 4 and so on"]
    rows = spark.createDataFrame(list(enumerate(private + public)), "doc_id long, text string")
    added = {r.doc_id: [s for s in r.spans if not s.strict] for r in personal.personal_data(rows, judge).collect()}
    assert [len(added[i]) > 0 for i in range(len(rows.collect()))] == [True] * len(private) + [False] * len(public)


def test_long_runs_take_linear_time(spark, judge):
    texts = ["a" * 500_000, "1." * 200_000, "1 " * 200_000, "a.a" * 200_000 + "@", "x@a" + ".a" * 200_000, "+" + "1-" * 200_000, "a@b.c " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in personal.personal_data(rows, judge).collect()}
    assert found[0] == 0 and found[4] == 1 and found[6] == 20_000


def test_no_documents(spark):
    assert personal.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
