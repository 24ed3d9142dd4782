"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of the tables, and returns the documents
to go on with; the last one returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.near_duplicates import near_duplicate_groups
from courierflow.llm.packing import pack_documents
from courierflow.llm.quality_classifier import classify_quality
from courierflow.llm.quality_rules import apply_rules
from courierflow.llm.queries import tokenizer_file
from courierflow.llm.repeated_passages import WORDS_51, remove_repeats
from courierflow.llm.tables import kept, read


def trusted_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that trusted text makes improbable."""
    return classify_quality(docs, read(spark, folder, "labels")).where("kept").select(docs.columns)


def well_formed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the document rules."""
    return apply_rules(docs, read(spark, folder, "labels")).where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates,
    once: a row that repeats its id and text would pass for a copied passage later."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words that occur elsewhere, then those of 400 bytes,
    which may be few words or have no blanks at all. A document that loses all its
    text stays, empty."""
    by_words = kept(remove_repeats(docs, WORDS_51).select(docs.columns), "without-repeated-words")
    return remove_repeats(by_words).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of what is left into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", trusted_language),
    ("quality rules", well_formed),
    ("near-duplicate documents", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. What each keeps is written
    to the shared folder and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
