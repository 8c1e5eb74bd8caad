"""Stored summary text files, as listed from the summary folder tree.

A listing row carries the file's path, trial, kind, name, content and
modification time. Only ``.txt`` files count (the suffix is case-sensitive);
a file uploaded again replaces its earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.columns import normalize_newlines, page_number, strip_text

SUMMARY_COLUMNS = ["trial_id", "kind", "file_name", "page_num", "text", "modified_at"]


class NoSummaryFiles(RuntimeError):
    """Raised when a summary folder holds no ``.txt`` file."""


def list_summary_folder(spark: SparkSession, root: str) -> DataFrame:
    """A listing of the text files under ``root``, laid out as ``<kind>/trial_id=<id>/<file name>``."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(root, wholetext=True)
    path = F.url_decode("_metadata.file_path")
    folder = r"([^/]+)/trial_id=([^/]+)/[^/]+$"
    return files.select(
        path.alias("file_path"), F.url_decode(F.regexp_extract("_metadata.file_path", folder, 2)).alias("trial_id"),
        F.regexp_extract(path, folder, 1).alias("kind"), F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"), F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"))


def load_summary_files(listing: DataFrame, require_files: bool = True) -> DataFrame:
    """Latest version of every ``.txt`` summary, with its page number and stripped text.

    ``page_num`` comes from the first ``page<digits>_page_summary.txt`` in the
    file name (9999 when absent); CRLF becomes LF and surrounding whitespace is
    removed, so blank files keep their row with an empty text. Raises
    :class:`NoSummaryFiles` when no file qualifies and ``require_files`` is set.
    """
    txt = listing.where(F.col("file_name").endswith(".txt"))
    latest = txt.groupBy("file_path").agg(
        F.max(F.struct("modified_at", "trial_id", "kind", "file_name", "content")).alias("v")
    )
    out = latest.select(
        F.col("v.trial_id").cast("string").alias("trial_id"),
        F.col("v.kind").alias("kind"),
        F.col("v.file_name").alias("file_name"),
        page_number("v.file_name").alias("page_num"),
        strip_text(normalize_newlines("v.content")).alias("text"),
        F.col("v.modified_at").alias("modified_at"),
    )
    if require_files and out.isEmpty():
        raise NoSummaryFiles("no .txt summary file found")
    return out
