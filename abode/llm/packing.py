"""Packing of tokenized documents into few fixed-length sequences.

Documents longer than a sequence are cut. Pieces of a length are interchangeable,
so the plan is made from the number of pieces of each length: a table of at most
``capacity`` rows, however many documents there are. The plan follows the linear
grouping scheme. Long pieces fall into groups of equal size, each rounded up to
its longest piece. With so few sizes, whole configurations are chosen and used
many times. Then the actual pieces take their places, and short pieces go by best
fit into what is left. Spark numbers the pieces of each length and looks up each
one's place.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from abode.functions.numbering import number_rows
from abode.llm.store import written
from abode.llm.words import slices

# Words after which a worker forgets those it has not met lately, and the longest word remembered in bytes.
REMEMBERED_WORDS = 100_000
REMEMBERED_BYTES = 64
# Pieces numbered by one task, at most about so many of one length.
BLOCK_PIECES = 1_000_000

_MARKS = b".,;:!?"
# Byte-level vocabularies write visible Latin-1 characters as they are and the other bytes as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_encoders: dict[int, WordIds] = {}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit values, remembered for the next texts.

    For tokenizers that drop white space, ignore case and part letters from marks:
    ``The`` and ``the,`` take their ids from ``the``, and a word of small letters
    goes straight to the byte-level model. Words with other characters go to the
    tokenizer unchanged, as it knows control strings by their exact case.

    Words move to ``older`` when there are too many. Those met again come back, the
    others are forgotten at the next move, so memory stays small and common words stay known.
    """

    def __init__(self, model: str):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word in self.older:
            self[word] = self.older[word]
            return self[word]
        if word[-1] in _MARKS and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha() and word != word.lower():
            ids = self[word.lower()]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                found = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(_BYTE_CHARS))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def _pieces(model: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are used again and may still hold what earlier tasks needed.
        pa.default_memory_pool().release_unused()
        if hash(model) not in _encoders:
            _encoders[hash(model)] = WordIds(model)
        encoder = _encoders[hash(model)]
        for batch in batches:
            for part in slices(batch):
                row, piece, ids = [], [], []
                for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    whole = encoder.of(text or b"") + end
                    for n, at in enumerate(range(0, len(whole), 4 * capacity)):
                        row.append(i)
                        piece.append(n)
                        ids.append(whole[at : at + 4 * capacity])
                number = np.array(piece, np.int32)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(row, pa.int64())),
                    "piece": pa.array(number),
                    "start": pa.array(number.astype(np.int64) * capacity),
                    "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text and ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; a null text counts as empty. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (binary, little-endian 32-bit). The file is read where
    the job starts and need not exist on the executors. Its tokenizer must be
    of the kind that ``WordIds`` names.
    """
    run = _pieces(Path(tokenizer_file).read_text(encoding="utf-8"), capacity, end_id)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many pieces of each size fill ``room`` best, by dynamic programming over reachable sums."""
    reach = np.full(room + 1, -1)
    reach[0] = len(sizes)
    taken = np.zeros(room + 1, np.int64)
    for i, size in enumerate(sizes):
        for n in range(1, min(left[i], room // size) + 1):
            fresh = (reach[:-size] >= 0) & (reach[size:] < 0) & ((reach[:-size] != i) | (taken[:-size] == n - 1))
            at = np.flatnonzero(fresh) + size
            if not len(at):
                break
            taken[at] = np.where(reach[at - size] == i, taken[at - size], 0) + 1
            reach[at] = i
    count = [0] * len(sizes)
    at = int(np.flatnonzero(reach >= 0)[-1])
    while at:
        count[reach[at]] += 1
        at -= sizes[reach[at]]
    return count


def packing_plan(pieces: dict[int, int], capacity: int, groups: int = 512, short: int = 3) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces, given how many there are of each length.

    Each entry (length, first, n, sequence, offset) puts pieces ``first`` to
    ``first + n - 1`` of a length at ``offset`` in the n sequences from
    ``sequence`` on. Pieces of up to ``capacity / short`` tokens count as short.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    used = dict.fromkeys(pieces, 0)
    opened = 0
    free: dict[int, list[tuple[int, int]]] = {}

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], n, sequence, offset))
        used[length] += n

    large = [(x, pieces[x]) for x in sorted(pieces, reverse=True) if x > capacity // short]
    total = sum(n for _, n in large)
    rows: list[list[list[int]]] = []
    room = 0
    for length, n in large:
        while n:
            if not room or len(large) <= groups:
                rows.append([])
                room = max(n, -(-total // groups)) if len(large) <= groups else -(-total // groups)
            take = min(n, room)
            rows[-1].append([length, take])
            n, room = n - take, room - take
    sizes = [row[0][0] for row in rows]
    left = [sum(n for _, n in row) for row in rows]
    while any(left):
        top = next(i for i, n in enumerate(left) if n)
        left[top] -= 1
        config = _fullest(sizes, left, capacity - sizes[top])
        left[top] += 1
        config[top] += 1
        times = min(left[i] // n for i, n in enumerate(config) if n)
        slots = [i for i, n in enumerate(config) for _ in range(n)]
        for i, n in enumerate(config):
            left[i] -= n * times
        while times:
            # As many sequences at once as the lengths in every slot stay the same.
            same = min([times, *(rows[i][0][1] // slots.count(i) for i in set(slots))])
            offset = 0
            for i in slots if same else ():
                put(rows[i][0][0], same, opened, offset)
                offset += rows[i][0][0]
                rows[i][0][1] -= same
            if not same:
                same = 1
                for i in slots:
                    rows[i] = [x for x in rows[i] if x[1]]
                    put(rows[i][0][0], 1, opened, offset)
                    offset += rows[i][0][0]
                    rows[i][0][1] -= 1
            for i in set(slots):
                rows[i] = [x for x in rows[i] if x[1]]
            free.setdefault(capacity - offset, []).append((opened, same))
            opened += same
            times -= same
    for length in sorted((x for x in pieces if x <= capacity // short), reverse=True):
        n = pieces[length]
        while n:
            gaps = sorted(x for x in free if free[x])
            at = bisect_left(gaps, length)
            if at == len(gaps):
                more = -(-n * length // capacity)
                free.setdefault(capacity, []).append((opened, more))
                opened += more
                continue
            gap = gaps[at]
            sequence, have = free[gap].pop()
            take = min(n, have)
            put(length, take, sequence, capacity - gap)
            if take < have:
                free[gap].append((sequence + take, have - take))
            free.setdefault(gap - length, []).append((sequence, take))
            n -= take
    return plan


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    keeps its other columns. Lengths in a sequence add up to at most ``capacity``
    and leave no gaps. Read it from a written table, as it is used twice.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, capacity), "_length long, _first long, _n long, _sequence long, offset long"
    )
    blocks = 16 + sum(counts.values()) // BLOCK_PIECES
    numbered = number_rows(
        pieces,
        [],
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)),
        [F.col("doc_id"), F.col("piece")],
        ["length"],
        start=0,
        name="_nth",
    )
    place = (F.col("length") == F.col("_length")) & F.col("_nth").between(F.col("_first"), F.col("_first") + F.col("_n") - 1)
    return (
        numbered.join(F.broadcast(plan), place)
        .withColumn("sequence_id", F.col("_sequence") + F.col("_nth") - F.col("_first"))
        .drop("_length", "_first", "_n", "_sequence", "_nth")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece with a checksum of its ids and its place."""
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id)
    return packed(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)
