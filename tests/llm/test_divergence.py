"""Divergence of sources against a plain version in whole numbers. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from abode.llm.divergence import source_divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least_docs=3, top_terms=20):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        add = lambda a, b: (a - b) ** 2 // b
        for s in names:
            pairs = [(-sum(add(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(-add(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("blocks", [{}, {"block_sources": 2, "block_terms": 7}])
def test_divergences_match_whole_numbers(spark, blocks):
    rng = random.Random(13)
    words = ["".join(rng.choices("abÉéÇ", k=rng.randint(1, 3))) for _ in range(60)]
    rows = []
    for _ in range(300):
        lang, source = rng.choice(["xx", "yy", None, ""]), rng.choice(["s1", "s2", "S3", "ü", None, ""])
        rows.append((rng.choice([" ", "1", "\n"]).join(rng.choices(words[len(source or "") * 10 :], k=rng.randint(0, 50))), lang, source))
    # A language without counted terms, one with a single source, a repeated row, a very long text and empty ones.
    rows += [("once", "zz", "a"), ("twice", "zz", "b"), (None, "zz", "c"), ("w w", "one", "only")] + [rows[0]] * 3
    rows += [("long " * 60_000, "xx", "s1"), (None, "xx", "s9"), ("", None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    docs = docs.withColumns({c: F.lit("mine") for c in ("term", "n", "p", "value", "place")})
    got = [tuple(r) for r in source_divergences(docs, top_terms=20, **blocks).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
