"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document's set of word shingles gets a MinHash signature. The forest has
many trees, each of which reads the signature's values in an order of its own.
Sorted in a tree's order, documents with a long common prefix are neighbours;
those that share a prefix of a given depth form a region.

Regions of the least depth tie documents into candidate groups. A group that
fits a task is confirmed there, on full sets. Larger groups go down the forest:
a region that fits is confirmed, and only those that do not go deeper, where
prefixes tell more documents apart. A deeper prefix is shared less often, so more
trees are grown there. A region of near copies stays large at any depth, but its
documents are soon linked through one that they share, and then it is left alone.
Where regions were too large, the rarest shingles lead to any links still missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.components import components
from abode.llm.store import written
from abode.llm.words import mixed, slices, words_of

# Depths of the forest, and how many trees have regions there. Random pairs of similarity 0.8 share a
# region of the first level all but once in 100,000, of the second all but once in 10,000.
LEVELS = ((3, 16), (6, 32), (12, 64))
# Values of the signatures of documents that go down the forest.
LONG_SIGNATURE = 256
# Documents in a region that is confirmed whole, at most.
LEAF_DOCS = 256
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct k-word shingles of each text, and where each text's begin.

    Words are lower-cased (A-Z). A text of fewer than k words has its whole
    sequence as its only shingle; one without words has none.
    """
    words = words_of(texts, lower=True)
    at = words.starts(k)
    hashes, owner = words.shingles(k, at), words.owner[at]
    for n in range(1, k):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            at = words.first[short]
            whole = sum(words.hashes[at + j] * _FACTORS[j] for j in range(n)) + np.uint64(n)
            hashes, owner = np.append(hashes, mixed(whole)), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sketches(k: int, values: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(part.column("text"), k)
                full = np.flatnonzero(np.diff(first))
                at = first[full]
                sums = np.zeros((2, part.num_rows), np.uint64)
                low = np.zeros((part.num_rows, values), np.int32)
                if len(full):
                    for i in range(2):
                        sums[i, full] = np.add.reduceat(mixed(hashes * _FACTORS[-1 - i]), at)
                    for i in range(values):
                        least = np.minimum.reduceat(hashes * _FACTORS[i], at)
                        low[full, i] = (mixed(least) >> np.uint64(33)).astype(np.int32)
                signature = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, low.size + 1, values, dtype=np.int32)), pa.array(low.ravel())
                )
                columns = [part.column("doc_id"), np.diff(first), *sums.view(np.int64), signature]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                )

    return run


def _tree_orders(length: int) -> np.ndarray:
    """For each tree, the places in a signature of ``length`` values that it reads, in order."""
    trees, depth = max(n for _, n in LEVELS), max(d for d, _ in LEVELS)
    every = np.random.default_rng(11).permuted(np.tile(np.arange(length), (trees, 1)), axis=1)
    return every[:, :depth]


def _regions(sets: DataFrame, orders: np.ndarray, depth: int) -> DataFrame:
    """One row per document and tree, with a hash of the first ``depth`` values in the tree's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("signature").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.uint64)
            for tree, order in enumerate(orders):
                prefix = sum(mixed(values[:, order[j]] + np.uint64(j << 40)) * _FACTORS[j] for j in range(depth))
                team = mixed(prefix + np.uint64(tree * 64 + depth)).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_shingles"), pa.array(team)], ["doc_id", "n_shingles", "team"])

    return sets.select("doc_id", "n_shingles", "signature").mapInArrow(run, "doc_id long, n_shingles long, team long")


def _blocks(n: Column, n_shingles: Column, docs: float, shingles: float) -> Column:
    """Into how many blocks to deal so many documents, with ``docs`` and ``shingles`` a block at most on average."""
    return F.ceil(F.greatest(n / docs, n_shingles / shingles)).cast("int")


def _first_teams(regions: DataFrame) -> DataFrame:
    """Teams that confirm small regions whole and link most documents of crowded ones.

    Regions with the same members make one team. A document in crowded regions is
    dealt to a part of the largest; each part also holds the region's first document.
    """
    small = regions.where("parts = 1").select("doc_id", F.xxhash64("n", "members").alias("team")).distinct()
    crowded = regions.where("parts > 1")
    home = crowded.groupBy("doc_id").agg(F.max(F.struct("n", "team", "parts")).alias("h")).select("doc_id", "h.*")
    dealt = home.select("doc_id", "team", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    heads = crowded.where("doc_id = pivot").select("doc_id", "team", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return small.unionByName(dealt.unionByName(heads).select("doc_id", F.xxhash64("team", "part").alias("team")).distinct())


def _open_teams(crowded: DataFrame, labels: DataFrame, docs: int, shingles: int) -> DataFrame:
    """Teams for the pairs of crowded regions that are neither linked nor compared yet.

    Most documents of a region of near copies are linked by now. Each of the
    others (``open``) meets every document of the region, block by block.
    """
    named = crowded.join(labels, crowded.doc_id == labels.node, "left").select(
        "doc_id", "n_shingles", "team", F.coalesce("label", "doc_id").alias("label")
    )
    main = named.groupBy("team", "label").agg(F.count("*").alias("n")).groupBy("team").agg(F.max(F.struct("n", "label")).alias("main"))
    named = written(named.join(main, "team").withColumn("open", F.col("label") != F.col("main.label")).drop("main", "label"), "named")
    sizes = [
        _blocks(F.count_if(rows), F.sum(F.when(rows, F.col("n_shingles")).otherwise(0)), docs / 2, shingles / 2)
        for rows in (F.col("open"), ~F.col("open"))
    ]
    size = named.groupBy("team").agg(sizes[0].alias("left"), sizes[1].alias("linked")).where("left > 0")
    dice = F.xxhash64("doc_id")
    own = F.when(F.col("open"), F.pmod(dice, "left")).otherwise(F.col("left") + F.pmod(dice, "linked")).cast("int")
    last = F.when(F.col("open"), F.col("left") + F.col("linked")).otherwise(F.col("left")) - 1
    pairs = named.join(size, "team").select("doc_id", "open", "team", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    team = F.xxhash64("team", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.where("own <> other").select("doc_id", team.alias("team"), "open")


def _confirmed(k: int, percent: int):
    """Links of a team's ``open`` documents with all of it, as a team of its own for each component found."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = [shingle_sets(p.column("text"), k) for b in table.to_batches() for p in slices(b)]
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        hashes = np.concatenate([h for h, _ in parts])
        ids = table.column("doc_id").to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, token, seen = np.unique(hashes, return_inverse=True, return_counts=True)
        common = seen[token] > 1
        owner, token = owner[common], token[common]
        by_token = np.argsort(token, kind="stable")
        posting = owner[by_token]
        begin = np.searchsorted(token[by_token], np.arange(len(seen) + 1))
        mine = np.searchsorted(owner, np.arange(len(ids) + 1))
        label = np.arange(len(ids))
        for i in np.flatnonzero(table.column("open").to_numpy()):
            own = token[mine[i] : mine[i + 1]]
            lengths = begin[own + 1] - begin[own]
            ends = np.cumsum(lengths)
            if not len(ends):
                continue
            at = np.arange(ends[-1]) + np.repeat(begin[own] - ends + lengths, lengths)
            both = np.bincount(posting[at], minlength=len(ids))
            near = label[100 * both >= percent * (sizes[i] + sizes - both)]
            if (near != label[i]).any():
                near = np.append(near, label[i])
                label[np.isin(label, near)] = near.min()
        linked = np.bincount(label, minlength=len(ids))[label] > 1
        team = mixed(ids[label].astype(np.uint64)).view(np.int64)
        return pa.table({"node": ids[linked], "team": team[linked]})

    return run


def _rare_shingles(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """One row for each document and each of its rarest shingles, as ``team``.

    Two sets of the given similarity share one of these, if each set gives as many
    as it may lack of the other and one more, and all sets rank shingles alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(part.column("text"), k)
                n = np.diff(first)
                doc = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), n)))
                yield pa.RecordBatch.from_arrays([doc, pa.array(np.repeat(n, n)), pa.array(hashes.view(np.int64))], ["doc_id", "n_shingles", "team"])

    rows = written(texts.mapInArrow(run, "doc_id long, n_shingles long, team long"), "shingles")
    often = rows.groupBy("team").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("often", "team"))
    rarest = rows.join(often, "team").withColumn("place", place)
    return rarest.where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n_shingles")).select("doc_id", "n_shingles", "team")


def _down_the_forest(
    texts: DataFrame, links: DataFrame, confirmed: Callable[[DataFrame], DataFrame], k: int, percent: int, team_docs: int, team_shingles: int
) -> DataFrame:
    """Link the documents of large candidate groups level by level, and return the components of all links."""
    orders, groups = _tree_orders(LONG_SIGNATURE), components(links)

    def settled(regions: DataFrame) -> DataFrame:
        """Confirm all regions that are not linked through yet; return those too large for one task that still are not."""
        nonlocal links, groups
        named = regions.join(groups, regions.doc_id == groups.node, "left").withColumn("label", F.coalesce("label", "doc_id"))
        named = written(named.drop("node"), "named")
        size = named.groupBy("team").agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("pivot"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
            (F.min("label") < F.max("label")).alias("is_open"),
            F.when(F.count("*") > 2, _blocks(F.count("*"), F.sum("n_shingles"), min(team_docs, LEAF_DOCS), team_shingles)).otherwise(1).alias("parts"),
        )
        regions = written(named.drop("label").join(size.where("is_open"), "team"), "regions")
        links = links.unionByName(confirmed(_first_teams(regions).withColumn("open", F.lit(True))))
        groups = components(links)
        crowded = regions.where("parts > 1")
        now = crowded.join(groups, crowded.doc_id == groups.node, "left").withColumn("label", F.coalesce("label", "doc_id"))
        still = now.groupBy("team").agg((F.min("label") < F.max("label")).alias("is_open")).where("is_open").select("team")
        return written(crowded.join(still, "team"), "crowded")

    left = written(texts.mapInArrow(_sketches(k, LONG_SIGNATURE), SKETCH), "long_sketches")
    unsure = None
    for depth, trees in LEVELS:
        crowded = settled(_regions(left, orders[:trees], depth))
        unsure = crowded.select("doc_id").distinct() if unsure is None else unsure
        if crowded.isEmpty():
            break
        left = written(left.join(crowded, "doc_id", "left_semi"), "left")
    if unsure.isEmpty():
        return groups
    # Deeper regions may have parted near copies that have much in common with many others.
    crowded = settled(_rare_shingles(texts.join(unsure, "doc_id", "left_semi"), k, percent))
    more = written(_open_teams(crowded, groups, team_docs, team_shingles), "open")
    return groups if more.isEmpty() else components(links.unionByName(confirmed(more)))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    team_docs: int = 4096,
    team_shingles: int = 8_000_000,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` (long) and ``text``; other columns are ignored. Returns for
    every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, its own included) and ``kept`` (it is that document).

    Equal sets count as one document and are never paired. A link at similarity
    0.8 is missed by all trees of the first level about once in 100,000. Texts
    that are null or without words link with nothing. Rows with the same doc_id
    are one document, so all of them are kept or none. A row without doc_id links
    with nothing and is kept.
    """
    (depth, trees), length = LEVELS[0], LEVELS[0][0] * LEVELS[0][1]
    sketches = written(docs.select("doc_id", "text").mapInArrow(_sketches(shingle_words, length), SKETCH), "sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    sets = written(
        usable.groupBy("set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s"))
        .select("set_a", "set_b", "s.*"),
        "sets",
    )
    # The first level's trees start at disjoint parts of the signature.
    keyed = written(_regions(sets, np.arange(length).reshape(trees, depth), depth), "regions").select(F.col("doc_id").alias("node"), "team")
    shared = keyed.groupBy("team").agg(F.count("*").alias("n")).where("n > 1").select("team")
    candidates = components(written(keyed.join(shared, "team"), "neighbours"))
    grouped = sets.join(candidates, sets.doc_id == candidates.node).select("doc_id", "n_shingles", F.col("label").alias("team"))
    size = grouped.groupBy("team").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all_shingles"))
    grouped = written(grouped.join(size, "team"), "candidates")
    fits = (F.col("n") <= team_docs) & (F.col("all_shingles") <= team_shingles)

    def confirmed(teams: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", "text").join(teams, "doc_id")
        return written(texts.groupBy("team").applyInArrow(_confirmed(shingle_words, percent), "node long, team long"), "links")

    links = confirmed(grouped.where(fits).select("doc_id", "team", F.lit(True).alias("open")))
    large = grouped.where(~fits).select("doc_id")
    if large.isEmpty():
        groups = components(links)
    else:
        texts = docs.select("doc_id", "text").join(large, "doc_id").dropDuplicates(["doc_id"])
        groups = _down_the_forest(texts, links, confirmed, shingle_words, percent, team_docs, team_shingles)
    found = sets.join(groups, sets.doc_id == groups.node).select("set_a", "set_b", "label")
    low = sets.select("set_a", "set_b", F.col("doc_id").alias("low")).join(found, ["set_a", "set_b"], "left")
    low = low.select("set_a", "set_b", F.coalesce("label", "low").alias("low"))
    linked = usable.join(low, ["set_a", "set_b"]).select("doc_id", "n_shingles", F.col("low").alias("component_id"))
    alone = sketches.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
