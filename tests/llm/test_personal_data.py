"""Spans of personal data against plain patterns. All personal data here is made up for the tests."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from abode.llm import jobs
from abode.llm.personal_data import BASE, described, find_personal_data


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def n_digits(text):
    return len(re.sub("[^0-9]", "", text))


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m) <= 15),
]


def plain(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p, ok) in enumerate(PLAIN) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def spans_of(spark, rows, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"personal_data": F.lit(1), "text_2": F.lit("mine")})
    base = F.filter("personal_data", lambda s: s["kind_order"] < len(BASE))
    return find_personal_data(docs, **more).select("doc_id", described(base).alias("base"), described(F.col("personal_data")).alias("all"))


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(3)
    bits = ["a", "b.c", "@", "@", ".", "_", "-", " ", "+1", "555", "4111111111111111", "0", "25", "300", "é", "\n", "12.1.", "1.2.3.4", "(", "%", "😀"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 40)))) for i in range(3000)]
    rows += [(3000, None), (3001, ""), (3002, rows[7][1]), (3002, rows[7][1]), (None, "a@b.com"), (3003, "a@b.co x " * 2000)]
    got = spans_of(spark, rows).collect()
    text = dict(rows)
    assert len(got) == len(rows)
    assert [r.doc_id for r in got if r.base != plain(text[r.doc_id])] == []


def test_long_runs_are_read_once(spark):
    rows = [(0, "x" * 300_000), (1, "1" * 300_000), (2, "1.1." * 100_000), (3, "+1 " * 50_000), (4, "a.b@" * 50_000), (5, "12-" * 100_000)]
    assert [r.base.count("ip") for r in sorted(spans_of(spark, rows).collect())] == [0, 0, 50_000, 0, 0, 0]


def test_checksums_and_context_decide_on_other_kinds(spark):
    texts = {
        "pay DE89 3704 0044 0532 0130 00 now": "iban:4:31",
        "DE88 3704 0044 0532 0130 00": "",
        "GB82WEST12345698765432": "iban:0:22",
        "her SSN is 123-45-6789": "ssn:11:22",
        "part 123-45-6789": "",
        "her SSN is 000-45-6789": "",
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"': "secret:9:49",
        "commit 24be64439e3e49cf46b2d7c90f3602a3d0b907ff": "",
        "4465758382889437 4465758382889437": "card_in_run:0:16,card_in_run:17:33",
    }
    rows = list(enumerate(texts))
    assert {r.doc_id: r.all for r in spans_of(spark, rows).collect()} == dict(enumerate(texts.values()))
    assert {r.all for r in spans_of(spark, rows, least_score=1.1).collect()} == {""}


def test_no_documents(spark):
    assert spans_of(spark, [(0, "a@b.com")]).limit(0).count() == 0


def test_report_counts_base_spans(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    for r in jobs.document_personal_data(spark, folder).collect():
        spans = plain(texts.pop(r.doc_id))
        counts = Counter(s.split(":")[0] for s in spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [counts[k] for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(spans.split(",")) <= {*r.spans.split(","), ""}
    assert not texts
