"""Current versions of the registry, the readings and the treatment labels.

Inputs arrive with repeated rows, late corrections and several spellings of the
same treatment. Everything downstream reads these cleaned views instead of the
raw tables:

* :func:`current_trials` keeps the latest registry version of each trial.
* :func:`current_measurements` keeps the latest load of each reading and reads
  numbers delivered as text.
* :func:`normalize_treatment_labels` lists every label spelling with its
  canonical form.

Deduplication is an aggregate, not a window, and groups readings by their whole
key, so a trial holding a third of all rows never lands on a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions import sqltext as sq
from trialscope.functions.columns import (
    blank_to_null,
    canonical_label,
    label_parts,
    reading_value,
    strip_text,
)

# Date spellings accepted for registry dates.
DATE_FORMATS = ("M/d/yyyy", "MMMM d, yyyy")

CURRENT_TRIAL_COLUMNS = [
    "trial_id", "state", "crop", "county", "grower_name", "field_name",
    "planting_status", "planting_date", "reduced_product", "updated_at", "n_versions",
]


def clean_state(c) -> F.Column:
    """Two-letter state: stripped and upper-cased; blank gives NULL."""
    return F.upper(blank_to_null(c))


def clean_crop(c) -> F.Column:
    """Crop name: stripped, first letter upper case, the rest lower case; blank gives NULL."""
    s = blank_to_null(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def parse_date(c) -> F.Column:
    """A date written ``4/18/2025`` or ``April 18, 2025``; anything else gives NULL."""
    s = strip_text(c)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])


def latest_versions(trials: DataFrame) -> DataFrame:
    """One row per trial: its latest registry row as stored (``v``) and the distinct update times of all (``updates``)."""
    payload = [c for c in trials.columns if c not in ("trial_id", "updated_at")]
    return trials.groupBy("trial_id").agg(
        F.max(F.struct("updated_at", *payload)).alias("v"), F.collect_set("updated_at").alias("updates"))


def merge_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Two results of :func:`latest_versions` as one, as if taken over both registries' rows."""
    return stored.unionByName(incoming).groupBy("trial_id").agg(
        F.max("v").alias("v"), F.array_distinct(F.flatten(F.collect_list("updates"))).alias("updates"))


def clean_trials(latest: DataFrame) -> DataFrame:
    """Trials from :func:`latest_versions`, with state and crop cleaned and versions counted."""
    return latest.select(
        "trial_id",
        clean_state("v.state").alias("state"),
        clean_crop("v.crop").alias("crop"),
        F.col("v.county").alias("county"),
        F.col("v.grower_name").alias("grower_name"),
        F.col("v.field_name").alias("field_name"),
        F.col("v.planting_status").alias("planting_status"),
        parse_date("v.planting_date").alias("planting_date"),
        F.col("v.reduced_product").alias("reduced_product"),
        F.col("v.updated_at").alias("updated_at"),
        F.size("updates").cast("long").alias("n_versions"),
    )


def current_trials(trials: DataFrame) -> DataFrame:
    """One row per trial: its latest registry version, with state and crop cleaned."""
    return clean_trials(latest_versions(trials))


def trial_groups(trials: DataFrame) -> DataFrame:
    """(trial_id, state, crop) of current trials with both state and crop known."""
    return (
        current_trials(trials)
        .select("trial_id", "state", "crop")
        .where(F.col("state").isNotNull() & F.col("crop").isNotNull())
    )


READING_KEY = ["trial_id", "page", "treatment", "sample_id", "metric"]

# Whole readings that one task sorts: about 100 MB of them.
READINGS_PER_TASK = 250_000


def current_measurements(measurements: DataFrame) -> DataFrame:
    """The latest load of every reading, with canonical treatment labels and numeric values.

    A reading is identified by trial, page, treatment, specimen and metric. Exact
    repeats collapse; a later ``loaded_at`` replaces the earlier value. ``value``
    is the delivered number, or the delivered text read as a number (padding
    removed; ``"N/A"``, ``"<LOD"`` and blanks give NULL).

    The number is read on each raw row first, so the deduplication is a
    ``max_by`` over primitive values: a hash aggregate that combines map-side
    and never sorts the raw readings.
    """
    keyed = measurements.select(
        "trial_id", "page", canonical_label("treatment").alias("treatment"), "sample_id", "metric",
        reading_value("value", "raw_value").alias("value"), "loaded_at",
    )
    return keyed.groupBy(*READING_KEY).agg(
        F.max_by("value", "loaded_at").alias("value"),
        F.max("loaded_at").alias("loaded_at"),
    )


def current_readings(measurements: DataFrame) -> DataFrame:
    """The current row of every reading with its delivered text, unit and load time.

    The greatest ``loaded_at`` wins even if it holds no number; among equals,
    the row whose stored treatment comes first.

    Whole rows with texts are grouped by sorting. They are spread by their key
    first, so that no task sorts a whole input split; few readings are loaded
    twice, so combining them before would save little. The number of tasks is
    explicit and grows with the readings: adaptive execution merges partitions
    by their compressed size, which says little about the memory that their rows need.
    """
    row = F.struct(reading_value("value", "raw_value").alias("value"), "raw_value", "unit", "loaded_at")
    order = F.struct((-F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("age"), "treatment")
    keyed = measurements.select("trial_id", "page", canonical_label("treatment").alias("treatment"), "sample_id", "metric",
                                row.alias("row"), order.alias("order"))
    tasks = max(int(measurements.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-measurements.count() // READINGS_PER_TASK))
    latest = keyed.repartition(tasks, *READING_KEY).groupBy(*READING_KEY).agg(F.min_by("row", "order").alias("row"))
    return latest.select("trial_id", "page", "treatment", F.col("sample_id").alias("specimen_id"), "metric", "row.*")


def label_table(label_column) -> DataFrame:
    """Canonical form, product, rate class and control flag for a column of raw labels."""
    product, rate = label_parts("raw_label")
    return label_column.select(
        "raw_label",
        canonical_label("raw_label").alias("canonical"),
        product.alias("product"),
        rate.alias("rate_class"),
        F.when(rate.isNotNull(), product == F.lit("UTC")).alias("is_control"),
    )


def normalize_treatment_labels(plots: DataFrame, measurements: DataFrame, applications: DataFrame) -> DataFrame:
    """Every distinct treatment spelling in the data with its canonical label.

    Spellings come from plots, measurements, applications and the keys of the
    plots' per-treatment map. Each source is reduced to distinct labels before
    the union, so only one small row per spelling is shuffled.
    """
    sources = [
        plots.select(F.col("treatment").alias("raw_label")),
        measurements.select(F.col("treatment").alias("raw_label")),
        applications.select(F.col("treatment").alias("raw_label")),
        plots.select(F.explode(F.map_keys("diff_by_treatment")).alias("raw_label")),
    ]
    labels = reduce(
        DataFrame.unionByName, [s.where(F.col("raw_label").isNotNull()).distinct() for s in sources]
    ).distinct()
    return label_table(labels)


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

CURRENT_TRIALS_SQL = f"""
WITH latest AS (
  SELECT * FROM trials QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY updated_at DESC) = 1
),
versions AS (SELECT trial_id, COUNT(DISTINCT updated_at) AS n_versions FROM trials GROUP BY trial_id)
SELECT l.trial_id,
       upper({sq.blank_null("l.state")}) AS state,
       upper(substr({sq.blank_null("l.crop")}, 1, 1)) || lower(substr({sq.blank_null("l.crop")}, 2)) AS crop,
       l.county, l.grower_name, l.field_name, l.planting_status,
       CAST(coalesce(try_strptime({sq.strip("l.planting_date")}, '%-m/%-d/%Y'),
                     try_strptime({sq.strip("l.planting_date")}, '%B %-d, %Y')) AS DATE) AS planting_date,
       l.reduced_product, l.updated_at, v.n_versions
FROM latest l JOIN versions v USING (trial_id)
"""

NORMALIZE_TREATMENT_LABELS_SQL = f"""
WITH labels AS (
  SELECT treatment AS raw_label FROM plots UNION SELECT treatment FROM measurements
  UNION SELECT treatment FROM applications
  UNION SELECT unnest(map_keys(diff_by_treatment)) FROM plots
),
parsed AS (
  SELECT raw_label, {sq.canon("raw_label")} AS canonical,
         CASE WHEN position('@' IN raw_label) > 0 AND
                   lower(regexp_replace(substr(raw_label, position('@' IN raw_label) + 1), '{sq.WS}+', '', 'g'))
                   IN ('fulln', 'reducedn') THEN 1 END AS ok
  FROM labels WHERE raw_label IS NOT NULL
)
SELECT raw_label, canonical,
       CASE WHEN ok = 1 THEN {sq.product("canonical")} END AS product,
       CASE WHEN ok = 1 THEN {sq.rate("canonical")} END AS rate_class,
       CASE WHEN ok = 1 THEN {sq.product("canonical")} = 'UTC' END AS is_control
FROM parsed
"""
