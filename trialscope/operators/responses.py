"""Settling model calls from the call log: usable text, or why there is none.

A request may have several attempts, through a primary or a fallback
transport, and rows may be logged twice. Each request's outcome is computed
with mergeable aggregates only (``max`` of structs and a set of attempt
numbers), so repeated rows change nothing, the aggregation combines map-side,
and the same aggregates drive the streaming merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions import sqltext as sq
from trialscope.functions.columns import blank_to_null, exact_mean, parsed_json

# Where a reply's text may sit, in order of preference.
CONTENT_PATHS = ("$.choices[0].message.content", "$.predictions[0].content", "$.output")

OUTCOME_COLUMNS = [
    "request_id", "trial_id", "kind", "page", "style", "transport", "http_status",
    "attempts", "status", "text",
]


def _string_at(v: Column, path: str) -> Column:
    """The JSON string at ``path`` of a parsed body; NULL when absent or not a string."""
    return F.when(
        F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit("STRING"),
        F.variant_get(v, path, "string"),
    )


def reply_content(body: str | Column, allow_raw: Column | bool = False) -> Column:
    """The stripped text of a reply body, NULL when it has none.

    Tries chat content, then ``predictions[0].content``, then ``output``; each
    counts only if it is a string with non-blank text. With ``allow_raw``, a
    JSON body without such a field gives its own stripped text. A body that is
    not JSON has no content.
    """
    b = F.col(body) if isinstance(body, str) else body
    v = parsed_json(b)
    picks = [blank_to_null(_string_at(v, p)) for p in CONTENT_PATHS]
    raw = F.when(v.isNotNull() & allow_raw, blank_to_null(b))
    return F.coalesce(*picks, raw)


def chat_content(body: str | Column) -> Column:
    """Stripped ``choices[0].message.content`` of a chat reply, NULL when absent or blank."""
    b = F.col(body) if isinstance(body, str) else body
    return blank_to_null(_string_at(parsed_json(b), CONTENT_PATHS[0]))


def with_content(responses: DataFrame) -> DataFrame:
    """Adds each logged reply's usable ``content``; only fallback replies may use their raw body."""
    return responses.withColumn("content", reply_content("body", F.col("transport") == F.lit("fallback")))


def outcome_aggregates() -> list[Column]:
    """Mergeable aggregates that settle a request, over rows of :func:`with_content`."""
    content = F.col("content")
    success = (F.col("http_status") == 200) & content.isNotNull()
    order = [F.col("attempt").alias("attempt"), F.col("received_at").alias("received_at"),
             F.col("resp_id").alias("resp_id")]
    carried = [F.col(c).alias(c) for c in ("trial_id", "kind", "page", "style", "transport", "http_status")]
    return [
        F.max(F.when(success, F.struct(*order, *carried, content.alias("text")))).alias("best_ok"),
        F.max(F.struct(*order, *carried)).alias("best_any"),
        F.collect_set("attempt").alias("attempt_set"),
        F.max("received_at").alias("last_received_at"),
    ]


def outcome_columns() -> list[Column]:
    """Outcome columns computed from :func:`outcome_aggregates`."""
    ok = F.col("best_ok").isNotNull()

    def used(c: str) -> Column:
        return F.when(ok, F.col(f"best_ok.{c}")).otherwise(F.col(f"best_any.{c}")).alias(c)

    status = (
        F.when(ok, F.lit("ok"))
        .when(F.col("best_any.http_status") == 200, F.lit("empty"))
        .otherwise(F.lit("model_error"))
    )
    return [
        "request_id", used("trial_id"), used("kind"), used("page"), used("style"), used("transport"),
        used("http_status"), F.size("attempt_set").cast("long").alias("attempts"),
        status.alias("status"), F.col("best_ok.text").alias("text"),
    ]


def settle(responses: DataFrame) -> DataFrame:
    """Outcome per request plus ``last_received_at``."""
    agg = with_content(responses).groupBy("request_id").agg(*outcome_aggregates())
    return agg.select(*outcome_columns(), "last_received_at")


def model_response_outcomes(responses: DataFrame) -> DataFrame:
    """One settled outcome per request: ``ok`` with its text, else ``empty`` or ``model_error``."""
    return settle(responses).select(*OUTCOME_COLUMNS)


def response_status_audit(outcomes: DataFrame) -> DataFrame:
    """Requests per kind, status and transport, with retry counts."""
    return outcomes.groupBy("kind", "status", "transport").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("n_retried"),
        exact_mean("attempts").alias("mean_attempts"),
    )


def pending_model_requests(responses: DataFrame) -> DataFrame:
    """Requests that still lack a usable answer and must be sent again."""
    s = settle(responses).where(F.col("status") != "ok")
    return s.select(
        "request_id", "trial_id", "kind", "page", "style",
        F.col("status").alias("last_status"), "attempts", "last_received_at",
    )



# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.


def _sql_string_at(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' "
            f"THEN nullif({sq.strip(f'json_extract_string(body, {chr(39)}{path}{chr(39)})')}, '') END")


_CONTENT_SQL = (
    "CASE WHEN json_valid(body) THEN coalesce("
    + ", ".join(_sql_string_at(p) for p in CONTENT_PATHS)
    + ") END"
)

# CTEs that settle every request of the call log, ending with ``settled``.
SETTLED_CTES = f"""
logged AS (SELECT DISTINCT ON (resp_id) * FROM model_responses),
c AS (SELECT *, coalesce({_CONTENT_SQL}, CASE WHEN transport = 'fallback' THEN nullif({sq.strip("body")}, '') END)
                AS content FROM logged),
c2 AS (SELECT *, http_status = 200 AND content IS NOT NULL AS success FROM c),
best_ok AS (SELECT * FROM c2 WHERE success
            QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, received_at DESC, resp_id DESC) = 1),
best_any AS (SELECT * FROM c2
             QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, received_at DESC, resp_id DESC) = 1),
per AS (SELECT request_id, COUNT(DISTINCT attempt) AS attempts, MAX(received_at) AS last_received_at
        FROM c2 GROUP BY request_id),
settled AS (
  SELECT a.request_id,
         coalesce(o.trial_id, a.trial_id) AS trial_id, CASE WHEN o.request_id IS NOT NULL THEN o.kind ELSE a.kind END AS kind,
         CASE WHEN o.request_id IS NOT NULL THEN o.page ELSE a.page END AS page,
         CASE WHEN o.request_id IS NOT NULL THEN o.style ELSE a.style END AS style,
         CASE WHEN o.request_id IS NOT NULL THEN o.transport ELSE a.transport END AS transport,
         CASE WHEN o.request_id IS NOT NULL THEN o.http_status ELSE a.http_status END AS http_status,
         p.attempts,
         CASE WHEN o.request_id IS NOT NULL THEN 'ok' WHEN a.http_status = 200 THEN 'empty' ELSE 'model_error' END AS status,
         o.content AS text, p.last_received_at
  FROM best_any a LEFT JOIN best_ok o USING (request_id) JOIN per p USING (request_id)
)"""

MODEL_RESPONSE_OUTCOMES_SQL = f"""
WITH {SETTLED_CTES}
SELECT request_id, trial_id, kind, page, style, transport, http_status, attempts, status, text FROM settled
"""

RESPONSE_STATUS_AUDIT_SQL = f"""
WITH {SETTLED_CTES}
SELECT kind, status, transport, COUNT(*) AS n_requests, COUNT(*) FILTER (WHERE attempts > 1) AS n_retried,
       {sq.exact_mean("attempts")} AS mean_attempts
FROM settled GROUP BY kind, status, transport
"""

PENDING_MODEL_REQUESTS_SQL = f"""
WITH {SETTLED_CTES}
SELECT request_id, trial_id, kind, page, style, status AS last_status, attempts, last_received_at
FROM settled WHERE status <> 'ok'
"""
