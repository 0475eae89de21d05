"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on everything that the one
before it kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm.contamination import find_passages
from branchlens.llm.jobs import is_contaminated, tokenizer_path
from branchlens.llm.language_id import UNKNOWN, has_letters, identify, learn_filters
from branchlens.llm.near_duplicates import one_of_each_group
from branchlens.llm.packing import pack_sequences
from branchlens.llm.repeated_text import without_repeats
from branchlens.llm.storage import settle
from branchlens.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Texts beside the rest of their rows, so that no column of theirs can clash."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken from the rows that ``_rows`` made of it."""
    return [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]


def drop_unreadable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language: those with text and letters, also
    where no document has a language label to learn from."""
    filters = learn_filters(docs)
    if not filters.languages:
        return docs.filter(has_letters("text"))
    found = identify(_rows(docs), filters)
    return found.filter(F.col("lang_pred") != UNKNOWN).select(_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that occur earlier."""
    out = without_repeats(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else out


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_passages(_rows(docs), read_table(spark, tables_dir, "benchmark"))
    return found.filter(~is_contaminated()).select(_columns(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_sequences(docs, tokenizer_path())


STAGES = [
    ("language", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name)
    return docs
