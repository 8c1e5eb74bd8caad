"""Checking the figures that stored summaries cite against the data they were written from."""

from __future__ import annotations

import json
import math
import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from trialscope.operators.joins import bounded_broadcast
from trialscope.operators.summaries import REPORT_PAGES
from trialscope.session import ship_package

# Letters, digits, points and commas in a row; and what of these is a number once outer points and all commas are gone.
_RUN = re.compile(r"(?:[^\W_]|[.,])+")
_NUMBER = re.compile(r"[0-9]+(?:\.[0-9]+)?")


def numbers_in(text: str | None) -> list[str]:
    """The numbers a text cites, as written without commas; signs are ignored: ``-1,250.5 ppm.`` gives ``1250.5``."""
    runs = (run.strip(".,").replace(",", "") for run in _RUN.findall(text or ""))
    return [run for run in runs if _NUMBER.fullmatch(run)]


def json_figures(text: str | None) -> list[float]:
    """The absolute values of all numbers in a JSON document, nested ones and those in its texts included; keys give none."""
    found, open_values = set(), [json.loads(text)] if text else []
    while open_values:
        value = open_values.pop()
        if isinstance(value, dict):
            open_values.extend(value.values())
        elif isinstance(value, list):
            open_values.extend(value)
        elif isinstance(value, str):
            found.update(map(float, numbers_in(value)))
        elif isinstance(value, (int, float)) and not isinstance(value, bool):
            found.add(abs(float(value)))
    return [v for v in found if math.isfinite(v)]


@F.pandas_udf(ArrayType(StringType()))
def _numbers_in(text: pd.Series) -> pd.Series:
    return text.map(numbers_in)


@F.pandas_udf(ArrayType(DoubleType()))
def _json_figures(text: pd.Series) -> pd.Series:
    return text.map(json_figures)


def _supported(cited: DataFrame, figures: DataFrame) -> DataFrame:
    """Adds ``supported``: whether a figure of the same trial page rounds to the cited number.

    Both are sorted together, so each number meets only its nearest neighbours
    below and above, not every figure of its page.
    """
    both = cited.withColumn("figure", F.lit(None).cast("double")).unionByName(
        figures.select("trial_id", "page", F.col("figure").alias("at"), "figure"), allowMissingColumns=True)
    page = Window.partitionBy("trial_id", "page")
    below = F.last("figure", ignorenulls=True).over(page.orderBy("at", F.col("figure").isNull()))
    above = F.last("figure", ignorenulls=True).over(page.orderBy(F.desc("at"), F.col("figure").isNull()))
    near = F.least(F.col("at") - below, above - F.col("at"))
    return both.select("*", F.coalesce(near <= F.col("tolerance"), F.lit(False)).alias("supported")).where(
        F.col("number").isNotNull())


def unsupported_numbers(texts: DataFrame, documents: list[DataFrame], thresholds: DataFrame) -> DataFrame:
    """Adds to (trial_id, page, ``text``) rows the ``numbers`` they cite and those that nothing of their trial page supports.

    ``documents`` hold (trial_id, page, document) rows of JSON text; the bands of
    a page support its texts too. A figure supports a number if they differ by at
    most half a unit of the number's last written decimal place.
    """
    ship_package(texts.sparkSession)
    read = texts.withColumn("numbers", _numbers_in("text"))
    number = F.explode("numbers").alias("number")
    decimals = F.length(F.regexp_extract("number", r"\.(.*)", 1))
    cited = read.select("trial_id", "page", number).distinct().select(
        "*", F.col("number").cast("double").alias("at"), (0.5 * F.pow(F.lit(10.0), -decimals) + 1e-6).alias("tolerance"))
    figures = reduce(DataFrame.unionByName, [
        d.select("trial_id", "page", F.explode(_json_figures("document")).alias("figure")) for d in documents]).distinct()
    bands = thresholds.select("page", F.explode(F.array("low", "high", "target")).alias("band")).groupBy("page").agg(
        F.collect_set(F.abs("band")).alias("bands"))
    in_band = F.exists("bands", lambda b: F.abs(b - F.col("at")) <= F.col("tolerance"))
    unsupported = _supported(cited, figures).join(bounded_broadcast(bands), "page", "left").where(
        ~F.col("supported") & ~F.coalesce(in_band, F.lit(False)))
    per_page = unsupported.groupBy("trial_id", "page").agg(F.collect_set("number").alias("wrong"))
    wrong = F.coalesce("wrong", F.array().cast("array<string>"))
    return read.join(per_page, ["trial_id", "page"], "left").withColumn(
        "unsupported", F.filter("numbers", lambda n: F.array_contains(wrong, n))).drop("wrong")


def summary_number_audit(summaries: DataFrame, documents: list[DataFrame], thresholds: DataFrame) -> DataFrame:
    """Per stored page summary: how many numbers it cites, and those that no figure of its trial page supports.

    See :func:`unsupported_numbers` for ``documents`` and what counts as support.
    """
    files = summaries.where(F.col("page_num").isin(*REPORT_PAGES)).select(
        "trial_id", "kind", "file_name", F.col("page_num").alias("page"), "text")
    return unsupported_numbers(files, documents, thresholds).select(
        "trial_id", "kind", "file_name", F.col("page").alias("page_num"), F.size("numbers").cast("long").alias("n_numbers"),
        F.size("unsupported").cast("long").alias("n_unsupported"),
        F.array_sort(F.array_distinct("unsupported")).alias("unsupported"))
