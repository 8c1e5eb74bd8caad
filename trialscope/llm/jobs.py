"""Ready-to-run corpus jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. The jobs run an operator of this package over its whole
table and reduce its output to a digest per document, page or vector.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import (
    bitplane_clusters, compression_quality, embedding_dedup, exact_dedup, labels, large_item_packing, mixing, packing,
    page_text, phrases, simhash, toxicity, url_filter, vector_codes, warc,
)
from trialscope.operators.joins import salted_join
from trialscope.sources.store import pin, scratch_dir

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document keeps each text; the documents enter a new digest index in several batches."""
    found = exact_dedup.deduplicate_in_batches(_table(spark, root, "documents"), scratch_dir(spark, root, "digests"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url; templates are judged by the labels of their pages' texts."""
    pages = pin(page_text.labelled_pages(*(_table(spark, root, name) for name in ("pages", "documents", "labels"))))
    return url_filter.judge_urls(pages, URL_RULES, bad=F.col("bad"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that the mix of all sources takes, and the output shards and slots they go to."""
    documents, pieces = mixing.mix(_table(spark, root, "documents"))
    taken = pieces.groupBy("source_no", "start").agg(
        F.sum(F.col("length") * F.col("times")).alias("taken"),
        F.array_sort(F.flatten(F.collect_list(F.transform("slots", lambda s: F.struct(s.shard, s.slot))))).alias("slots"))
    # Documents without words share their start with the next document.
    full = documents.where("size > 0").join(taken, ["source_no", "start"])
    empty = documents.where("size = 0").withColumn("taken", F.lit(0).cast("long")).withColumn(
        "slots", F.array().cast(taken.schema["slots"].dataType))
    return full.unionByName(empty).select("doc_id", "size", "source_size", "target", "taken", "slots")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the packed sequences."""
    pieces = packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Direct links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, root, "embeddings"), threshold=0.95)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to web archives and describes each record read back from them."""
    pages = _table(spark, root, "pages")
    path = scratch_dir(spark, root, "archives")
    warc.write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.record_table(warc.read_archive(spark, path)).select(
        F.col("source_key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    documents, held_out = _table(spark, root, "documents"), labels.id_remainder("doc_id", 4) == 2
    scores = compression_quality.score_quality(documents, quality_model(documents, _table(spark, root, "labels")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_model(documents: DataFrame, known: DataFrame) -> compression_quality.CompressionModel:
    """The quality model, fitted on at most 2,000 labelled documents of each class that are not held out."""
    texts = labels.training_texts(documents, known, "quality", 2000, usable=labels.id_remainder("doc_id", 4) != 2)
    return compression_quality.fit(texts[1], texts[0])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; fitted on at most 2,000 labelled documents of each class, a fifth held out."""
    documents, remainder = _table(spark, root, "documents"), labels.id_remainder("doc_id", 5)
    texts = labels.training_texts(documents, _table(spark, root, "labels"), "toxic", 2000, usable=remainder != 0)
    scores = toxicity.score_toxicity(documents, toxicity.fit(texts[1], texts[0]))
    return scores.select("doc_id", (remainder == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_recurring_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document and those removed because 35 in a row also stand elsewhere."""
    cleaned = phrases.remove_recurring(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def sequences_of_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in as few sequences of 1024 tokens as possible; only longer ones are cut."""
    pieces = large_item_packing.pack_whole_documents(_table(spark, root, "documents"), scratch_dir(spark, root, "pieces"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def _joined_digest(numbers: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, with its error, that of all embeddings with its label, and the codebooks' digest."""
    coded, codebooks = vector_codes.encode_vectors(
        _table(spark, root, "embeddings"), scratch_dir(spark, root, "codes"), "label")
    # A text that also stands for a missing label, so that these count together.
    coded = coded.withColumn("_label", F.to_json(F.struct("label")))
    by_label = coded.groupBy("_label").agg(F.try_sum("error").alias("label_error"))
    digest = _joined_digest([x for book in codebooks for entry in book for x in entry])
    return salted_join(coded, by_label, "_label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding with its squared distance, the clusters' and the total inertia, and the centroid's digest."""
    found, centroids = bitplane_clusters.cluster_vectors(_table(spark, root, "embeddings"))
    found = pin(found)
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    sums = {r.cluster: r.cluster_inertia for r in inertia}
    known = [(k, sums[k], _joined_digest(c)) for k, c in enumerate(centroids) if k in sums]
    total = None if None in sums.values() else sum(sums.values())
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
