"""From raw documents to packed training sequences, in five stages.

STAGES lists them in order. Each takes (spark, docs, data folder) and returns
what is left of ``docs`` with the same columns; the last returns the pieces of
the packed sequences. :func:`run` applies them to a folder's ``documents`` table
and stores every stage's result in the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import compression_quality, exact_dedup, jobs, mixing, packing, simhash
from trialscope.sources.store import materialize, scratch_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text the compression classifier rejects."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return compression_quality.filter_quality(docs, model, 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each text, and of repeated rows one.

    Ids may repeat or be null: a row goes only for its own text. Rows without an id go before any other.
    """
    found = exact_dedup.deduplicate_in_batches(docs, scratch_dir(spark, sf_dir, "digests"))
    copies = found.where("not kept").select(F.col("doc_id").alias("_copy_id"), F.col("digest").alias("_copy_digest"))
    marked = docs.withColumn("_digest", exact_dedup.text_digest(F.col("text")))
    same = (F.col("_digest") == F.col("_copy_digest")) & F.col("doc_id").eqNullSafe(F.col("_copy_id"))
    return marked.join(copies, same, "left_anti").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows are told apart by id and text, since ids may repeat or be null; rows without an id go before any other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = docs.withColumn("_row", row)
    found = simhash.near_duplicates(marked, id_col="_row", shingle_words=3, max_bits=3)
    copies = found.where(F.col("_row") != F.col("component_id")).select("_row")
    return marked.join(copies, "_row", "left_anti").select(docs.columns)


# About as many words as a training sequence holds, so that most documents stay whole.
BLOCK_WORDS = 1024


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts and repeats documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs, block_words=BLOCK_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and places them in sequences of 2048 ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = scratch_dir(spark, sf_dir, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{base}/{number}")
    return docs
