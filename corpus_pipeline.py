"""Turns raw documents into training sequences.

Five stages, each over everything its predecessor kept: documents without a recognisable language
go, runs of lines that stand earlier in the corpus are deleted, one document of each group of
near-duplicates stays, sources are mixed to target weights, and what is left is packed into
sequences of tokens. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstate.llm import jobs, language, line_runs, mixing, packing, simhash
from fleetstate.llm.storage import stored
from fleetstate.session import new_run_dir

TOKEN_BUDGET, MOST_COPIES = 1.0, 4


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` as predicted from their text."""
    predicted = language.train(docs).column("text")["lang_pred"]
    return docs.withColumn("lang", predicted).filter(F.col("lang") != language.UNKNOWN)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of line runs; documents that were copies as a whole go."""
    left = line_runs.remove_repeated_runs(docs).filter("removed_lines = 0 or text <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Ids may be null or repeated, so rows are told apart by a number of their own. It is stored, as
    it could change when the rows are read again. A row without an id stays only if its group has
    none with one.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")),
                  "numbered-documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "doc.text"), id_column="place",
                                     shingle_words=3, max_bits=2)
    copies = stored(groups.filter("place.row <> component_id.row").select("place.row"), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str, token_budget: float = TOKEN_BUDGET,
                  most_copies: int = MOST_COPIES) -> DataFrame:
    """Documents whose sources, languages and topics have their target weights.

    ``token_budget`` is the size of the mix as a share of the tokens given. Documents of scarce kinds
    are repeated, up to ``most_copies`` times; of common kinds a part is left out.
    """
    mixed = mixing.mix(docs, keep=token_budget, copies=most_copies)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("mix.copies")))
    return mixed.select(F.struct(*docs.columns).alias("doc"), copies).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language", known_languages),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
