"""Properties: results do not depend on partitioning or row order; label canonicalisation laws."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.functions.columns import canonical_label, ratio_mean
from trialscope.operators import fertilizer, readings
from trialscope.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _shuffled(df, parts):
    return df.repartition(parts).orderBy(F.rand(seed=parts))


LABEL = st.builds(
    lambda product, rate, sp1, sp2, upper: (
        (product.upper() if upper else product.lower()) + sp1 + "@" + sp2 + (rate.upper() if upper else rate)
    ),
    st.sampled_from(["utc", "NX-L", "nx-d1", "A", "Product 7"]),
    st.sampled_from(["Full N", "Reduced N", "full  n", "REDUCEDN"]),
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["", " ", "  "]),
    st.booleans(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(LABEL | st.text(max_size=12), min_size=1, max_size=20))
def test_label_canonicalisation_laws(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    once = df.select(canonical_label("l").alias("c"))
    twice = once.select(canonical_label("c").alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()]
    spaced = df.select(canonical_label(F.concat(F.lit("  "), F.upper("l"), F.lit(" "))).alias("c"))
    for original, noisy in zip(once.collect(), spaced.collect()):
        if original.c is not None and " @ " in original.c and original.c.endswith(" N"):
            assert noisy.c == original.c.upper().replace(" @ FULL N", " @ Full N").replace(" @ REDUCED N", " @ Reduced N")


def test_salted_join_equals_plain_join(spark):
    from trialscope.operators.joins import salted_join

    big = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('t', CAST(id % 50 AS STRING)) END AS trial_id",
        "id", "CAST(id * 0.5 AS DOUBLE) AS v", "map('k', id) AS m",
    )
    small = spark.createDataFrame([("hot", "Corn"), ("t1", "Soybean"), ("t2", None)], "trial_id string, crop string")
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = big.join(small, "trial_id", how)
        salted = salted_join(big, small, "trial_id", how)
        assert sorted(map(str, plain.drop("m").collect())) == sorted(map(str, salted.drop("m").collect())), how


def test_salted_join_never_broadcasts_the_repeated_rows(spark, monkeypatch):
    from trialscope.operators import joins

    big = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 0 ELSE id % 50 END AS trial_id", "id")
    small = spark.range(40).selectExpr("id AS trial_id", "id * 2 AS twice")
    check = joins.bounded_broadcast
    monkeypatch.setattr(joins, "bounded_broadcast", lambda df: check(df, max_rows=10))
    for how in ("left", "inner", "left_semi", "left_anti"):
        salted = joins.salted_join(big, small, "trial_id", how)
        assert _rows(salted) == _rows(big.join(small, "trial_id", how)), how
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan, how


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from trialscope import jobs

    names = ["benchmark_refresh_plan", "current_trials", "load_summary_files", "pending_model_requests"]
    utc = {n: _rows(getattr(jobs, n)(spark, sf001)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        other = {n: _rows(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


PIECES = st.sampled_from(["{trial_data}", "{comparative_data}", "{{", "}}", "{", "}", "%", "x", " ", "{trial", "data}"])


@settings(max_examples=40, deadline=None)
@given(st.lists(PIECES, max_size=12), st.sampled_from(['{"a": 1}', "{comparative_data} 50%", ""]))
def test_template_fill_reads_left_to_right_once(spark, pieces, data):
    from trialscope.plans.prompts import fill_template, template_tokens

    template = "".join(pieces)
    want, i = [], 0
    while i < len(template):
        for token, value in (("{trial_data}", data), ("{comparative_data}", "PEERS"), ("{{", "{"), ("}}", "}")):
            if template.startswith(token, i):
                want.append(value)
                i += len(token)
                break
        else:
            want.append(template[i])
            i += 1
    df = spark.createDataFrame([(template, data)], "t string, d string")
    values = {"trial_data": F.col("d"), "comparative_data": F.lit("PEERS")}
    got = df.select(fill_template(template_tokens(F.col("t")), values).alias("p")).first().p
    assert got == "".join(want)


WHITESPACE_HEAVY = st.text(alphabet=st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　ab.é")), max_size=20)


@settings(max_examples=40, deadline=None)
@given(st.lists(WHITESPACE_HEAVY | st.text(max_size=15), min_size=1, max_size=10))
def test_strip_and_word_count_agree_with_python(spark, texts):
    from trialscope.functions.columns import strip_text, word_count

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_text("t").alias("s"), word_count("t").alias("w")).collect()
    assert [r.s for r in got] == [t.strip() for t in texts]
    assert [r.w for r in got] == [len(t.split()) for t in texts]


VALUES = st.lists(st.floats(-1e9, 1e9).filter(lambda x: x == 0 or abs(x) > 1e-6), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(VALUES)
def test_means_of_ratios_are_exact_in_any_order(spark, values):
    def mean(values, parts):
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        return df.agg(ratio_mean("v")).first()[0]

    want = float(sum(map(Fraction, values)) / len(values))
    got = mean(values, 1)
    assert abs(got - want) <= 4 * max(math.ulp(want), 1e-24) and got == mean(values[::-1], 5)


def test_lone_trial_has_no_margin_over_its_own_mean(spark):
    bests = [1 / 3, 1e-7 / 3, 2e8 / 7, -0.1, 1e-30]
    means = spark.createDataFrame([(f"T{i}", 9, "m", "UTC @ Full N", v) for i, v in enumerate(bests)],
                                  "trial_id string, page int, metric string, treatment string, value double")
    groups = spark.createDataFrame([(f"T{i}", f"S{i}", "Corn") for i in range(5)], "trial_id string, state string, crop string")
    assert [r.margin for r in readings.peer_average_of_max(means, groups).collect()] == [0.0] * 5
