"""The main text of web pages, and the labels that pages take from documents with the same text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.exact_dedup import text_digest
from trialscope.llm.text import single_spaced, words
from trialscope.session import ship_package

# Each alternative runs to its end mark or, without one, to the end of the page, so that reading takes linear time.
MARKUP = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9]*)[^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)")
INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s samp small span strong sub sup u wbr".split())
BESIDE = frozenset(("nav", "header", "footer", "aside", "h1"))


def main_text(html: str | None) -> str:
    """Words of the page's articles, else of its ``main`` part, else of the page, joined by single spaces.

    Navigation, headers, footers, asides and the headline do not belong to it.
    """
    html = html or ""
    found: dict[str, list[str]] = {"article": [], "main": [], "": []}
    inside = {"article": 0, "main": 0}
    beside, nested, at = "", 0, 0

    def add(piece: str) -> None:
        if not beside:
            found[""].append(piece)
            for name, depth in inside.items():
                if depth:
                    found[name].append(piece)

    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        name, step = (m[3] or "").lower(), -1 if m[2] else 1
        if name not in INLINE:
            add(" ")
        if beside:
            nested += step * (name == beside)
            beside = beside if nested else ""
        elif name in BESIDE and step > 0:
            beside, nested = name, 1
        elif name in inside:
            inside[name] = max(0, inside[name] + step)
    add(html[at:])
    for pieces in found.values():
        text = b" ".join(words(unescape("".join(pieces)))).decode("utf-8")
        if text:
            return text
    return ""


def _main_texts(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for frame in frames:
        yield frame.map(main_text)


def labelled_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every page's ``page_id`` and ``url``, and whether its text is ``bad``: toxic or of low quality.

    A page has the labels of the documents whose whole text is its main text;
    one bad label among copies suffices. ``bad`` is null where no label is known.
    """
    ship_package(pages.sparkSession)
    known = labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")).where("bad is not null")
    text = F.btrim(single_spaced(F.col("text")), F.lit(" "))
    texts = (docs.select("doc_id", F.when(text != "", text_digest(text)).alias("digest")).where("digest is not null")
             .join(known, "doc_id").groupBy("digest").agg(F.max("bad").alias("bad")))
    read = F.pandas_udf(_main_texts, "string")
    shown = pages.select("page_id", "url", read("html").alias("text")).select(
        "page_id", "url", F.when(F.col("text") != "", text_digest(F.col("text"))).alias("digest"))
    return shown.join(texts, "digest", "left").select("page_id", "url", "bad")
