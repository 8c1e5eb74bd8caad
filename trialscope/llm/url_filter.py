"""URL filtering with host lists and a tree of path templates.

Explicit rules come first. Other urls are judged by the template their path
belongs to: per host, path segments are generalised level by level, branches
whose labelled pages do not differ from their siblings are merged, and a
template is rejected when the smoothed share of bad labels under it is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.sources.store import pin

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILDCARD = "*"
# Merged segments in templates; no path holds a question mark.
SIMILAR, UNLABELLED = "?similar", "?unlabelled"
REPEATED = r"((?:[^/]+/){1,4}?)\1{2,}"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null.

    ``rules`` holds (``host/path``, verdict) pairs. A rule fits its host and
    all subdomains when the path starts with the rule's path.
    """
    picked = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        picked.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*picked) if picked else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_shape(path: Column) -> Column:
    """The path's segments with digit-bearing ones as wildcards, joined by ``/``.

    Of up to four folders that repeat in a row, as crawlers find them in endless
    links, two rounds are kept.
    """
    parts = F.transform(F.split(F.regexp_replace(path, "^/", ""), "/"),
                        lambda s: F.when(s.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(s))
    return F.regexp_replace(F.array_join(parts, "/"), REPEATED, "$1$1")


def _skip_common(tree: DataFrame) -> DataFrame:
    """Moves the segments that all shapes below a template share from ``rest`` to the template."""
    same = F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b))
    shared = F.when(F.forall(same, lambda s: s), F.size("low")).otherwise(F.array_position(same, False).cast("int") - 1)
    # What the first and the last in order have in common, all between them have too.
    common = tree.groupBy("host", "template").agg(F.min("rest").alias("low"), F.max("rest").alias("high")).select(
        "host", "template", shared.alias("shared")).where("shared > 0")
    start = F.coalesce("shared", F.lit(0))
    return tree.join(common, ["host", "template"], "left").withColumns({
        "template": F.when(start > 0, F.concat_ws("/", "template", F.array_join(F.slice("rest", F.lit(1), start), "/")))
        .otherwise(F.col("template")),
        "rest": F.slice("rest", start + 1, F.lit(2**31 - 1))}).drop("shared")


def path_templates(shapes: DataFrame, similar: float = 2.0) -> DataFrame:
    """Adds the ``template`` of every distinct (``host``, ``shape``).

    ``shapes`` also has ``pages``, ``bad`` and ``good`` (page and label
    counts). From the host down, branch by branch, segment values are merged if
    their share of bad labels lies within ``similar`` standard errors of their
    siblings'. Pages without labels are merged with these, and sections without
    labels only with each other, so that no section is judged by labels of
    others. Only distinct shapes with counts are shuffled, never single pages,
    and a round of jobs passes all folders up to the next branch.
    """
    tree = pin(shapes.withColumn("rest", F.split("shape", "/")).withColumn("template", F.lit("")))
    b, g = F.col("b"), F.col("g")
    others_b, others_g = F.col("all_b") - b, F.col("all_g") - g
    share = F.col("all_b") / (F.col("all_b") + F.col("all_g"))
    error = F.sqrt(share * (1 - share) * (1 / (b + g) + 1 / (others_b + others_g)))
    alike = F.when((b + g > 0) & (others_b + others_g > 0),
                   F.abs(b / (b + g) - others_b / (others_b + others_g)) <= similar * error).otherwise(False)
    unlabelled = b + g == 0
    name = F.when(alike | (unlabelled & F.col("is_page")), F.lit(SIMILAR)).when(unlabelled, F.lit(UNLABELLED)).otherwise(
        F.col("segment"))
    # A closing slash does not make a page's name a section.
    last = F.array_join(F.slice("rest", 2, 2**31 - 1), "/") == ""
    while not tree.where(F.size("rest") > 0).isEmpty():
        tree = pin(_skip_common(tree)).withColumn("segment", F.get("rest", F.lit(0)))
        branches = tree.where("segment is not null").groupBy("host", "template", "segment").agg(
            F.sum("bad").alias("b"), F.sum("good").alias("g"), F.count("*").alias("shapes"),
            F.min(last).alias("is_page"))
        parents = branches.groupBy("host", "template").agg(
            F.sum("b").alias("all_b"), F.sum("g").alias("all_g"), F.sum("shapes").alias("all_shapes"))
        names = branches.join(parents, ["host", "template"]).select(
            "host", "template", "segment", name.alias("name"), (F.col("all_shapes") == 1).alias("alone"))
        # The only shape left below a template has no siblings further down either and keeps its other segments.
        added = F.when(F.col("alone"), F.array_join("rest", "/")).otherwise(F.col("name"))
        tree = pin(tree.join(names, ["host", "template", "segment"], "left").select(
            *shapes.columns,
            F.when(F.col("segment").isNull() | F.col("alone"), F.array().cast("array<string>"))
            .otherwise(F.slice("rest", 2, 2**31 - 1)).alias("rest"),
            F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), added))
            .alias("template")))
    return tree.drop("rest")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               bad: Column | None = None, reject_above: float = 0.5, weight: float = 4.0) -> DataFrame:
    """Every page's ``host``, ``path``, matching ``rule``, ``verdict``, ``template`` and its ``bad_share``.

    ``bad`` labels pages (true, false or null when unknown); by default the
    pages that the rules cover are the labels. A page without a rule is
    blocked when bad labels / (labels + ``weight``) of its template exceeds
    ``reject_above``, so little evidence never blocks. Null urls and urls
    without ``://`` have an empty host and path and are judged like any other;
    repeated rows are judged alike.
    """
    split = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
        (F.lit(None).cast("boolean") if bad is None else bad).alias("bad"))
    judged = split.withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    if bad is None:
        judged = judged.withColumn("bad", F.col("match.verdict") == "block")
    judged = judged.withColumn("shape", path_shape(F.col("path")))
    tree = path_templates(judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count_if(F.col("bad")).alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    labels = F.sum("bad") + F.sum("good")
    shares = tree.groupBy("host", "template").agg((F.sum("bad") / (labels + weight)).alias("bad_share"))
    verdicts = tree.join(shares, ["host", "template"]).select("host", "shape", "template", "bad_share")
    learned = F.when(F.col("bad_share") > reject_above, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"], "left").select(
        id_col, "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"), "template", "bad_share")
