"""Corpus jobs over a folder of stored tables (``<folder>/<table>.parquet``).

Each job applies one operator of this package to its whole table and returns the full result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.llm import (centroids, compression, decontamination, extraction, language, licenses,
                            line_runs, mixing, neighbours, packing, resampling, simhash, warc)
from fleetstate.llm.storage import stored
from fleetstate.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file; ``TOKENIZER_DIR`` names its folder unless one is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("p")) \
        .select("doc_id", "held_out", "p.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the compression verdict of every document."""
    return compression.judge(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that stand earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_runs(docs)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling rate of every document in a flatter mix as large as the corpus, and how often it is
    taken; documents of scarce kinds up to four times."""
    return mixing.mix(_table(spark, folder, "documents"), keep=1.0, copies=4).select("doc_id", "mix.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(_table(spark, folder, "pages"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back through their index."""
    archives = new_run_dir(spark, "warc")
    directory = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_captures(directory, archives).drop("url")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of each cluster and of all, and a digest of
    its centroid."""
    assigned, found = centroids.cluster(_table(spark, folder, "embeddings"))
    assigned = stored(assigned, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found]
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that repeat passages of benchmark items, and which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"),
                                          _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the rank of those drawn."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
