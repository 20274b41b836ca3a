"""How far the sources of a language differ in their words, computed in a three-dimensional cube.

Every pair of sources needs a sum over all terms. The cube's axes are blocks of
sources, blocks of sources again, and blocks of terms. A task owns one cell: it
gets the slices of its sources and terms, computes the part that its terms add
to each pair, and the parts are added up along the term axis. So neither a
language's vocabulary nor all its sources ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.store import written
from abode.llm.words import lower_words, slices, word_class

COUNTS = "lang string, source string, term string, n long, docs long"
# A probability p is held as the whole number 1 + floor(SCALE * p), so that all arithmetic is exact.
SCALE = 1_000_000_000
_LETTERS = word_class()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, and a row with an empty term for each group itself."""
    for batch in batches:
        for part in slices(batch, size=16 << 20):
            words, owner = lower_words(part.column("text"), _LETTERS)
            words = words.dictionary_encode()
            terms = pa.concat_arrays([words.dictionary, pa.array([""], pa.large_string())])
            lang, source = (part.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
            _, first, group = np.unique(lang * part.num_rows + source, return_index=True, return_inverse=True)
            per_doc, n = np.unique(owner * len(terms) + words.indices.to_numpy(), return_counts=True)
            own, term = np.divmod(per_doc, len(terms))
            key, at = np.unique(group[own] * len(terms) + term, return_inverse=True)
            none = np.zeros(len(first), np.int64)
            n = np.append(np.bincount(at, n, len(key)).astype(np.int64), none)
            docs = np.append(np.bincount(at, minlength=len(key)), none)
            own, term = np.divmod(np.append(key, np.arange(1, len(first) + 1) * len(terms) - 1), len(terms))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("lang").take(pa.array(first[own])),
                    part.column("source").take(pa.array(first[own])),
                    terms.take(pa.array(term)).cast(pa.string()),
                    pa.array(n),
                    pa.array(docs),
                ],
                ["lang", "source", "term", "n", "docs"],
            )


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed probability of a term that occurs ``n`` times among ``total``, as a whole number."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.greatest(total + n_terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _cell(table: pa.Table) -> pa.Table:
    """What the terms of one cell add to the divergence of each pair of its sources."""
    table = table.combine_chunks()
    is_term = table.column("term").is_valid().to_numpy()
    sources, rows = table.filter(pa.array(~is_term)), table.filter(pa.array(is_term))
    place = sources.column("place").to_numpy()
    order = np.argsort(place)
    place, unseen = place[order], sources.column("p").to_numpy()[order]
    term = rows.column("term").combine_chunks().dictionary_encode()
    term = term.chunk(0) if isinstance(term, pa.ChunkedArray) else term
    p = np.repeat(unseen[:, None], len(term.dictionary), axis=1)
    p[np.searchsorted(place, rows.column("place").to_numpy()), term.indices.to_numpy()] = rows.column("p").to_numpy()
    # Terms that no source of the cell has add the same to a pair; the first cell counts them for the whole vocabulary.
    elsewhere = sources.column("n_terms")[0].as_py() - len(term.dictionary)
    block = sources.column("own").to_numpy()[order]
    mine, others = np.flatnonzero(block == block[0]), np.flatnonzero(block == block[-1])
    found = []
    for these, those in [(mine, others)] if block[0] == block[-1] else [(mine, others), (others, mine)]:
        for a in these:
            value = ((p[a] - p[those]) ** 2 // p[those]).sum(axis=1)
            value += elsewhere * ((unseen[a] - unseen[those]) ** 2 // unseen[those])
            found.append((np.full(len(those), a), those, value))
    a, b, value = (np.concatenate(x) for x in zip(*found, strict=True))
    names, pair = sources.column("source").take(pa.array(order)), a != b
    return pa.table(
        {
            "lang": sources.column("lang").take(pa.array(np.zeros(pair.sum(), np.int64))),
            "source": names.take(pa.array(a[pair])),
            "item": names.take(pa.array(b[pair])),
            "value": value[pair],
        }
    )


def source_divergences(
    docs: DataFrame, least_docs: int = 3, top_terms: int = 200, block_sources: int = 64, block_terms: int = 8192
) -> DataFrame:
    """Compare the word use of every source with each other source of its language, and with the language.

    Reads ``text``, ``lang`` and ``source``, a null as an empty string; other
    columns are ignored. A term is a run of letters (A-Z in lower case) or
    characters beyond ASCII; those in fewer than ``least_docs`` documents of a
    language do not count there. With add-one smoothing, p and q are a term's
    probabilities in two places, and (p - q)^2 / q is what it adds to their
    chi-squared divergence, in units of 1 / SCALE.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In the
    part ``pair`` an item is another source, q its probabilities, and the value the
    sum over all terms. In the part ``term`` an item is a term that the source
    uses more than its language does, for the ``top_terms`` largest values.
    Ranks fall by value; ties go by item. A language whose documents hold no
    counted term has the value 0 for all its pairs. Repeated rows all count.
    """
    grouped = docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    counts = grouped.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term")
    counts = written(counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    term = Window.partitionBy("lang", "term")
    terms = counts.where("n > 0").select(
        "lang",
        "source",
        "term",
        "n",
        F.sum("n").over(term).alias("lang_n"),
        F.sum("docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).cast("long").alias("is_first"),
    )
    terms = written(terms.where(F.col("lang_docs") >= least_docs).drop("lang_docs"), "terms")

    lang = Window.partitionBy("lang")
    sums = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("is_first").alias("firsts"))
    sources = counts.where("term = ''").select("lang", "source").join(sums, ["lang", "source"], "left").na.fill(0)
    sources = sources.select(
        "lang",
        "source",
        "total",
        F.sum("total").over(lang).alias("lang_total"),
        F.sum("firsts").over(lang).alias("n_terms"),
        (F.row_number().over(lang.orderBy("source")) - 1).alias("place"),
        F.count("*").over(lang).alias("n_sources"),
    )
    sources = written(
        sources.withColumns(
            {
                "own": F.floor(F.col("place") / block_sources).cast("int"),
                "source_blocks": F.ceil(F.col("n_sources") / block_sources).cast("int"),
                "term_blocks": F.greatest(F.ceil(F.col("n_terms") / block_terms), F.lit(1)).cast("int"),
            }
        ),
        "sources",
    )
    terms = terms.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("n_terms")))

    slice_columns = ["lang", "own", "source_blocks", "place", "term_block", "term", "p", "source", "n_terms"]
    used = terms.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks").cast("int")).withColumn("source", F.lit(None).cast("string"))
    unused = (
        sources.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
        .withColumn("term", F.lit(None).cast("string"))
        .withColumn("p", _share(F.lit(0), F.col("total"), F.col("n_terms")))
        .withColumn("n_terms", F.when(F.col("term_block") == 0, F.col("n_terms")).otherwise(0))
    )
    cells = (
        used.select(slice_columns)
        .unionByName(unused.select(slice_columns))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("other", "source_blocks")
    )
    parts = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_cell, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    more = terms.withColumn("q", q).where("p > q")
    typical = more.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair"))
    ranked = ranked.unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
