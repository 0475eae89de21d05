"""Corpus jobs: each takes (spark, tables_dir) and applies one operator to its
whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm.centroids import cluster_vectors
from branchlens.llm.contamination import find_passages
from branchlens.llm.language_id import identify, learn_filters
from branchlens.llm.near_duplicates import near_duplicate_groups
from branchlens.llm.packing import pack_sequences
from branchlens.llm.repeated_text import remove_repeats
from branchlens.llm.storage import settle
from branchlens.llm.text_index import exact_duplicates
from branchlens.llm.token_files import read_tokens, write_tokens
from branchlens.llm.toxicity import learn_examples, score_toxicity
from branchlens.llm.vector_search import nearest_neighbours
from branchlens.llm.web_archive import describe_archive, write_archive
from branchlens.llm.word_runs import word_runs
from branchlens.sources.storage import shared_work_dir
from branchlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    filters = learn_filters(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token files and describe what they hold."""
    path = shared_work_dir(spark, "token-files")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path(), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    examples = learn_examples(docs.join(labels, "doc_id"))
    return score_toxicity(docs.withColumn("held_out", held_out), examples).select(
        "doc_id", "held_out", "score", "predicted", "evidence"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe the records read back."""
    path = shared_work_dir(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return describe_archive(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path(), end_id=2)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that links of 75% shared shingles join."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages that occur earlier."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), keep_text=False)


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Every document's strongest run of repeated words, and digests of all runs
    and of the text without them."""
    found = word_runs(docs)
    # Exact comparison of length / period; runs come by start, then period.
    stronger = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    best = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(stronger(a, b), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors with their inertia and final centroids."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = settle(found, "clusters")
    sums = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
