"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table, which is written and
read again as the next stage's ``docs``. All but the last return the columns of
``documents``. ``run`` applies them all to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm.jobs import held_out, tokenizer_file
from abode.llm.language_id import UNKNOWN, identify_languages
from abode.llm.mixing import mix_sources
from abode.llm.near_duplicates import near_duplicate_groups
from abode.llm.packing import pack_documents
from abode.llm.shared_passages import remove_shared_passages
from abode.llm.store import written

# A text whose windows agree on no language any better than this is not prose in a known one.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach.

    If none teaches a language, all documents with letters stay.
    """
    labelled = docs.where(~held_out()).select("text", "lang")
    found = identify_languages(docs, labelled)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    # A text with letters scores 0 only where no language was learned.
    untaught = (F.col("score") == 0) & F.col("text").rlike(r"\p{L}")
    return found.where(known | untaught).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents with nothing left go."""
    left = remove_shared_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square root of their sizes."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the mixture into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("shared_passages", drop_shared_passages),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
