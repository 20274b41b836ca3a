"""Removal of word passages that an earlier document holds as well.

A window is ``width`` consecutive words. Documents are cut into passages: runs of
windows that share their least shingle, the anchor. Equal windows have equal
anchors, so all that must be compared meets under one anchor, wherever it comes
from. Anchors of a single document are dropped. Equal passages count once, for
their first document; later ones go whole. Passages that differ but share an
anchor are indexed in shards, each a compressed FM-index whose backward searches
find the windows that an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.fm_index import FmIndex, covered_windows
from abode.llm.store import written
from abode.llm.words import slices, words_of

# Words in an anchor.
ANCHOR_WORDS = 8
# Words in a shard's index.
SHARD_WORDS = 300_000
# Different passages under one anchor that go to an index, if they have no more words than two shards; beyond
# that their windows are compared one by one. So many passages of 50-word windows have at most 92 words each and
# always fit, unless their texts repeat themselves.
ANCHOR_PASSAGES = 4096
# Windows in a passage. Only texts that repeat themselves have longer runs under one anchor; those are cut.
PASSAGE_WINDOWS = 512


def _text_key(text: str | Column) -> Column:
    """Tells texts apart whose rows have the same doc_id."""
    return F.crc32(F.col(text) if isinstance(text, str) else text)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` consecutive values from each place on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    more = width - size
    return np.minimum(values[: len(values) - more], values[more:])


def _spans(begin: np.ndarray, end: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """A list of [begin, end] pairs for each of n owners; ``owner`` ascends."""
    pairs = pa.StructArray.from_arrays([pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["begin", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pairs)


SPANS = "array<struct<begin: int, end: int>>"


def _passages(width: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                at = words.starts(width)
                if not len(at):
                    continue
                hashes = np.full(len(words.start), np.iinfo(np.uint64).max)
                of = words.starts(ANCHOR_WORDS)
                hashes[of] = words.shingles(ANCHOR_WORDS, of)
                anchor, owner = _least(hashes, width - ANCHOR_WORDS + 1)[at], words.owner[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                place = np.arange(len(at))
                new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % most == 0
                begin = np.flatnonzero(new)
                windows = np.diff(np.append(begin, len(at)))
                first, owner = at[begin], owner[begin]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner)),
                        part.column("text_key").take(pa.array(owner)),
                        pa.array((first - words.first[owner]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(anchor[begin].view(np.int64)),
                        pa.array(words.runs(first, first + windows + width - 1).view(np.int64)),
                    ],
                    ["doc_id", "text_key", "first", "windows", "anchor", "content"],
                )

    return run


def _cut(width: int):
    """The text of wanted passages; under a crowded anchor, the hash of each window instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                wanted = part.column("wanted")
                flat = wanted.flatten()
                anchor, content, first, windows, crowded = (x.to_numpy(zero_copy_only=False) for x in flat.flatten())
                owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
                first = words.first[owner] + first
                whole = ~crowded
                begin, end = words.start[first[whole]], words.end[first[whole] + windows[whole] + width - 2]
                texts = [words.data[a:b].tobytes() for a, b in zip(begin, end, strict=True)]
                each = np.repeat(np.flatnonzero(crowded), windows[crowded])
                place = np.arange(len(each)) - np.repeat(np.cumsum(windows[crowded]) - windows[crowded], windows[crowded])
                single = words.runs(first[each] + place, first[each] + place + width)
                rows = np.append(np.flatnonzero(whole), each)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner[rows])),
                        pa.array(anchor[rows]),
                        pa.array(content[rows]),
                        pa.array(texts + [None] * len(each), pa.binary()).cast(pa.string()),
                        pa.array(np.append(np.zeros(whole.sum(), np.int64), single.view(np.int64))),
                        pa.array(np.append(np.zeros(whole.sum(), np.int64), place).astype(np.int32)),
                    ],
                    ["doc_id", "anchor", "content", "text", "window", "place"],
                )

    return run


def _searched(width: int):
    """Index the passages of one shard and report what earlier documents cover of each."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = words_of(table.column("text").chunk(0))
        n = words.counts
        _, symbol = np.unique(words.hashes, return_inverse=True)
        place = np.arange(len(symbol)) + words.owner
        text = np.zeros(len(symbol) + len(n), np.int64)
        text[place] = symbol + 1
        _, document = np.unique(table.column("doc_id").to_numpy(), return_inverse=True)
        first = words.first[:-1] + np.arange(len(n))
        index = FmIndex(text, np.repeat(document, n + 1), width)
        flag = covered_windows(index, text, first, n - width + 1, document, width).astype(np.int8)
        edge = np.diff(np.concatenate(([0], flag, [0])))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(first, begin, "right") - 1
        spans = _spans(begin - first[owner], end - first[owner] + width - 1, owner, len(n))
        out = pa.table({"anchor": table.column("anchor"), "content": table.column("content"), "spans": spans})
        return out.take(np.unique(owner))

    return run


def _without(columns: list[str]):
    """Drop the words under each row's spans, with the white space after them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                words = words_of(text)
                lists = part.column("_spans")
                begin, end = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                edges = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edges, words.first[owner] + begin, 1)
                np.add.at(edges, words.first[owner] + end, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = np.bincount(words.owner[gone], minlength=part.num_rows)
                stop = np.minimum(np.append(words.start, len(words.data))[1:], words.text[1:][words.owner])
                cover = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(cover, words.start[gone], 1)
                np.add.at(cover, stop[gone], -1)
                stays = np.cumsum(cover[:-1]) == 0
                offsets = np.concatenate(([0], np.cumsum(stays)))[words.text]
                left = pa.Array.from_buffers(
                    pa.large_string(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[stays])]
                ).cast(pa.string())
                left = pc.if_else(text.is_null(), None, left) if text.null_count else left
                new = {"text": left, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
                yield pa.RecordBatch.from_arrays([new.get(c, part.column(c) if c in part.schema.names else None) for c in columns], columns)

    return run


def remove_shared_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word under a window of ``width`` words that also begins in a document with a smaller doc_id.

    Reads ``doc_id`` (long) and ``text``. Returns the rows of ``docs`` with
    ``text`` less the removed words, and with ``n_words`` and ``n_removed`` (long,
    counted on the input), which replace columns of those names. Windows are
    judged on the input. Null texts stay null and have no words. A row without
    doc_id stays whole and removes nothing elsewhere; rows with the same doc_id
    remove nothing from each other.
    """
    keyed = docs.where("doc_id is not null").select("doc_id", _text_key("text").alias("text_key"), "text")
    passages = written(
        keyed.mapInArrow(_passages(width, PASSAGE_WINDOWS), "doc_id long, text_key long, first int, windows int, anchor long, content long"), "passages"
    )
    distinct = passages.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "text_key", "first", "windows")).alias("source"), F.max("doc_id").alias("latest")
    )
    anchors = distinct.groupBy("anchor").agg(
        F.min("source.doc_id").alias("low"), F.max("latest").alias("high"), F.count("*").alias("variants"),
        F.sum(F.col("source.windows") + width).alias("words"),
    )
    shared = written(distinct.join(anchors.where("low < high").select("anchor", "variants", "words"), "anchor"), "shared")

    contested = shared.where("variants > 1").withColumn(
        "crowded", (F.col("variants") > ANCHOR_PASSAGES) | (F.col("words") > 2 * SHARD_WORDS)
    )
    wanted = contested.groupBy(F.col("source.doc_id").alias("doc_id"), F.col("source.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("anchor", "content", "source.first", "source.windows", "crowded")).alias("wanted")
    )
    cut = written(
        keyed.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text", "wanted").mapInArrow(
            _cut(width), "doc_id long, anchor long, content long, text string, window long, place int"
        ),
        "cut",
    )
    total = contested.where("not crowded").agg(F.sum(F.col("source.windows") + width)).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_WORDS + 1))
    found = (
        cut.where("text is not null").withColumn("shard", shard).groupBy("shard")
        .applyInArrow(_searched(width), f"anchor long, content long, spans {SPANS}")
    )
    crowded = cut.where("text is null")
    earliest = crowded.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"))
    single = (
        crowded.join(earliest, ["anchor", "window"]).where("doc_id > low").groupBy("anchor", "content")
        .agg(F.collect_list(F.struct(F.col("place").alias("begin"), (F.col("place") + width).alias("end"))).alias("spans"))
    )
    covered = shared.select("anchor", "content", F.col("source.doc_id").alias("owner"), "latest").join(
        found.unionByName(single), ["anchor", "content"], "left"
    ).where("latest > owner or spans is not null")
    whole = F.array(F.struct(F.col("first").alias("begin"), (F.col("first") + F.col("windows") + width - 1).alias("end")))
    moved = F.transform("spans", lambda s: F.struct((s["begin"] + F.col("first")).alias("begin"), (s["end"] + F.col("first")).alias("end")))
    gone = (
        passages.join(covered, ["anchor", "content"])
        .select("doc_id", "text_key", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(moved).alias("spans"))
        .where("spans is not null")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    )
    joined = docs.join(gone, (docs["doc_id"] == gone["_doc"]) & (_text_key(docs["text"]) == gone["_key"]), "left").drop("_doc", "_key")
    kept = [f for f in docs.schema if f.name not in ("n_words", "n_removed")]
    names = [f.name for f in kept] + ["n_words", "n_removed"]
    schema = docs.select(*[f.name for f in kept]).withColumns({c: F.lit(0).cast("long") for c in names[-2:]}).schema
    return joined.mapInArrow(_without(names), schema)
