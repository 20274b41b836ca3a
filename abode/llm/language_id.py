"""Language identification with a small convolutional network over bytes.

The network reads windows of fixed length. Filters of several widths slide over
the lower-cased UTF-8 bytes, the strongest response of each filter in a window
goes through a rectifier and a softmax layer. It is trained with NumPy on a
bounded sample of labelled windows. For prediction, each filter's weights for
two neighbouring bytes are added up beforehand, so a response takes one or two
table look-ups. A text's language has the highest mean probability over all its
windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.words import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
# Windows classified together, which bounds the memory for their responses.
_BLOCK = 1024


@dataclass
class ByteNetwork:
    """filters[i]: width x 256 x channels; out: weights and bias from all channels to the languages."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts, lower-cased and padded with zero bytes, and the text of each."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    n = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(texts)), n)
    start = offsets[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[1:][owner][:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))], 0).astype(np.uint8) if len(owner) else np.zeros((0, WINDOW), np.uint8), owner


def train_network(texts: list[str], languages: list[str], channels: int = 16, steps: int = 600, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on random cuts of the first window of each text, so that short texts are learned too."""
    rng = np.random.default_rng(seed)
    windows, owner = byte_windows(pa.array(texts, pa.string()))
    known = sorted(set(languages))
    label = np.searchsorted(known, languages)[owner]
    widths = len(WIDTHS)
    weights = [rng.normal(0, 0.1, (w, 256, channels)).astype(np.float32) for w in WIDTHS]
    weights += [rng.normal(0, 0.1, (widths * channels, len(known))).astype(np.float32), np.zeros(len(known), np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), 64)
        x = windows[pick].astype(np.int64)
        length = np.where(rng.random(64) < 0.5, WINDOW, rng.integers(8, WINDOW, 64))
        x[np.arange(WINDOW) >= length[:, None]] = 0
        peaks, pooled = [], []
        for k, width in enumerate(WIDTHS):
            response = sum(weights[k][j][x[:, j : WINDOW - width + 1 + j]] for j in range(width))
            peaks.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
        hidden = np.concatenate(pooled, axis=1)
        model = ByteNetwork(known, weights[:widths], *weights[widths:])
        error = model.probabilities(hidden)
        error[np.arange(64), label[pick]] -= 1
        error /= 64
        back = (error @ weights[widths].T) * (hidden > 0)
        slopes = [np.zeros_like(w) for w in weights[:widths]] + [np.maximum(hidden, 0).T @ error, error.sum(axis=0)]
        for k, width in enumerate(WIDTHS):
            part = back[:, k * channels : (k + 1) * channels]
            for j in range(width):
                byte = np.take_along_axis(x, peaks[k] + j, axis=1)
                np.add.at(slopes[k][j], (byte, np.arange(channels)[None, :]), part)
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return ByteNetwork(known, weights[:widths], *weights[widths:])


def _pooled(windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
    """The strongest response of every filter in every window."""
    two = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
    out = []
    for width, tables in zip(WIDTHS, pairs, strict=True):
        reach = WINDOW - width + 1
        response = tables[0].take(two[:, :reach], axis=0)
        if width == 3:
            response += tables[1].take(windows[:, 2:], axis=0)
        elif width == 4:
            response += tables[1].take(two[:, 2:], axis=0)
        out.append(response.max(axis=1))
    return np.concatenate(out, axis=1)


def _predict(model: ByteNetwork, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = []
        for f in model.filters:
            tables = [(f[j][:, None] + f[j + 1][None]).reshape(-1, f.shape[2]) for j in range(0, len(f) - 1, 2)]
            pairs.append(tables + [f[-1]] * (len(f) % 2))
        for batch in batches:
            for part in slices(batch):
                windows, owner = byte_windows(part.column("text"))
                total = np.zeros((part.num_rows, len(model.languages)))
                for at in range(0, len(windows), _BLOCK):
                    block = slice(at, at + _BLOCK)
                    np.add.at(total, owner[block], model.probabilities(_pooled(windows[block], pairs)))
                mean = total / np.maximum(np.bincount(owner, minlength=part.num_rows), 1)[:, None]
                letters = part.column("_letters").fill_null(False).to_numpy(zero_copy_only=False)
                names = np.array([*model.languages, UNKNOWN], object)
                new = {
                    "lang_pred": pa.array(names[np.where(letters, mean.argmax(axis=1), -1)], pa.string()),
                    "score": pa.array(np.where(letters, np.minimum(mean.max(axis=1), 1), 0)),
                }
                yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in columns], columns)

    return run


def language_sample(labelled: DataFrame, per_language: int = 2000) -> list[tuple[str, str]]:
    """At most ``per_language`` windows of each language, each from a random place of another text.

    ``labelled`` has ``text`` and ``lang``; rows without either are left out.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    cut = labelled.where("text is not null and lang is not null").select(
        "lang", F.col("text").substr(place.cast("int"), F.lit(WINDOW)).alias("cut"), F.xxhash64("text", F.lit("sample")).alias("dice")
    )
    # Spark applies limits of up to 1000 rows a group before the shuffle, so a frequent language is never gathered.
    parts = -(-per_language // 500)
    rank = F.row_number().over(Window.partitionBy("lang", F.pmod("dice", F.lit(parts))).orderBy("dice", "cut"))
    rows = cut.where(F.col("cut").rlike(r"\p{L}")).withColumn("rank", rank).where(F.col("rank") <= per_language // parts)
    return [(r["cut"], r["lang"]) for r in rows.orderBy("lang", "dice", "cut").collect()]


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 2000) -> DataFrame:
    """Predict the language of every whole text with a network trained on ``labelled`` (text, lang).

    Reads only ``text`` of ``docs``. Returns its rows with ``lang_pred`` and
    ``score`` (mean probability, 0 to 1), which replace columns of those names.
    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if no row is labelled. At most ``per_language`` texts a language are
    learned from; every row is classified.
    """
    kept = docs.drop("lang_pred", "score")
    sample = language_sample(labelled, per_language)
    letters: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    result = kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    if not sample:
        return result
    model = train_network([text for text, _ in sample], [lang for _, lang in sample])
    return kept.withColumn("_letters", letters).mapInArrow(_predict(model, result.columns), result.schema)
