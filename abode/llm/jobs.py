"""One function for each operator that applies it to a folder of tables and returns a report.

The folder holds ``documents``, ``benchmark``, ``labels``, ``pages``,
``embeddings`` and ``conversations`` as Parquet. Texts are reported by counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.functions.numbering import number_rows
from abode.llm.divergence import source_divergences
from abode.llm.importance import draw_like_target
from abode.llm.language_id import identify_languages
from abode.llm.mixing import mix_sources
from abode.llm.near_duplicates import near_duplicate_groups
from abode.llm.packing import pack_documents
from abode.llm.personal_data import BASE, described, find_personal_data
from abode.llm.quality import STATISTICS, judge_quality
from abode.llm.reply_trees import format_best_branches, formatted, loss_text, read_turns
from abode.llm.sharding import shard_by_size
from abode.llm.shared_passages import remove_shared_passages
from abode.llm.url_rules import judge_urls
from abode.llm.vector_graph import nearest_vectors

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# A shard's record has this many bytes besides its text.
RECORD_BYTES = 16
SHARDS = 40
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL_RULES."""
    listed = spark.createDataFrame(list(URL_RULES.items()), "entry string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), listed).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes; copies of a text stay together where sizes allow."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_by_size(records, F.col("size"), F.col("text_crc32"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "anomaly")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out()).select("text", "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses because an earlier one has the same passage, and a checksum of the rest."""
    left = remove_shared_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that sources weigh as the square root of their sizes, in random order."""
    return mix_sources(_table(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and report what can be read back from the result."""
    order = [F.col(c) for c in ("turn", "role", "text")]
    numbered = number_rows(turns, [], F.floor(F.col("turn") / 1000), order, ["conv_id"], name="node")
    messages = numbered.select(
        F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )
    read = format_best_branches(messages).select(
        F.col("tree").alias("conv_id"), formatted("pieces").alias("whole"), loss_text("pieces").alias("loss")
    ).withColumn("turns", read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, each the likelier the more its words are those of the benchmark texts."""
    docs, target = (_table(spark, folder, name) for name in ("documents", "benchmark"))
    return draw_like_target(docs, target, percent=10, longest=1)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "personal_data")
    base = found.withColumn("base", F.filter("personal_data", lambda s: s["kind_order"] < len(BASE)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return base.select(
        "doc_id",
        *(count(kind.name) for kind in BASE),
        F.sha2(described(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        described(F.col("personal_data")).alias("spans"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words each stands out."""
    return source_divergences(_table(spark, folder, "documents"))
