"""Column expressions shared by the jobs.

All of these are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for sums, so means do not depend on row order or
# partitioning.
EXACT = "decimal(38,6)"

# Whitespace as Python's str.strip() sees it: every character that str.isspace()
# accepts (ASCII blanks, the file, group, record and unit separators, and the
# Unicode space and line separators).
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Canonical nitrogen-rate suffixes of a treatment label.
FULL_SUFFIX = " @ Full N"
REDUCED_SUFFIX = " @ Reduced N"
CONTROL_PRODUCT = "UTC"
FULL_CONTROL = CONTROL_PRODUCT + FULL_SUFFIX
REDUCED_CONTROL = CONTROL_PRODUCT + REDUCED_SUFFIX


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove all leading and trailing whitespace, newlines and Unicode spaces included."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, or NULL when nothing is left."""
    s = strip_text(c)
    return F.when(F.length(s) > 0, s)


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


# Optional sign, ASCII digits with at most one point, optional exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_from_text(c: str | Column) -> Column:
    """``" 4.40"`` gives 4.4; ``"N/A"``, ``"<LOD"``, ``"NaN"``, ``"12D"`` and ``""`` give NULL."""
    s = strip_text(c)
    return F.when(s.rlike(NUMBER), _try_double(s))


def parsed_json(text: str | Column) -> Column:
    """The JSON value that ``text`` is as a whole, as a variant; NULL when it is anything else.

    Spark's parser stops after the first value, so text after it would pass.
    Inside brackets only text that closes them could, inside braces only text
    that closes those, and no text does both.
    """
    c = col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    alone = F.variant_get(listed, "$[0]", "variant").isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone & named.isNotNull(), F.variant_get(listed, "$[0]", "variant"))


def is_json_object(text: str | Column) -> Column:
    """Whether ``text`` is exactly one JSON object."""
    return F.coalesce(F.schema_of_variant(parsed_json(text)).startswith("OBJECT"), F.lit(False))


def reading_value(value: str | Column = "value", raw: str | Column = "raw_value") -> Column:
    """A reading's number: the numeric column when delivered as a number, else its text read as one."""
    return F.coalesce(col(value), number_from_text(raw))


def label_parts(label: str | Column) -> tuple[Column, Column]:
    """Split a treatment label at its first ``@`` into (product, rate class).

    Both are NULL when the label does not have the ``<product> @ <Full|Reduced> N`` form;
    case and spacing do not matter.
    """
    lab = col(label)
    at = F.instr(lab, "@")
    left = F.substring_index(lab, "@", 1)
    right = F.substring(lab, at + 1, 1 << 30)
    squeezed = F.lower(F.regexp_replace(right, r"(?U)\s+", ""))
    rate = (
        F.when(at <= 0, F.lit(None))
        .when(squeezed == "fulln", F.lit("full"))
        .when(squeezed == "reducedn", F.lit("reduced"))
    )
    product = F.when(rate.isNotNull(), F.upper(strip_text(left)))
    return product, rate


def canonical_label(label: str | Column) -> Column:
    """Canonical spelling of a treatment label, e.g. ``'nx-l@reduced n '`` -> ``'NX-L @ Reduced N'``.

    Labels that do not parse are only trimmed. NULL stays NULL.
    """
    product, rate = label_parts(label)
    return F.when(
        rate.isNotNull(),
        F.concat(product, F.when(rate == "full", F.lit(FULL_SUFFIX)).otherwise(F.lit(REDUCED_SUFFIX))),
    ).otherwise(strip_text(label))


def product_of(canonical: str | Column) -> Column:
    """Product of a canonical label: the text before ``' @ '``, NULL when absent."""
    c = col(canonical)
    return F.when(F.instr(c, " @ ") > 0, F.substring_index(c, " @ ", 1))


def rate_of(canonical: str | Column) -> Column:
    c = col(canonical)
    return (
        F.when(c.endswith(FULL_SUFFIX), F.lit("full"))
        .when(c.endswith(REDUCED_SUFFIX), F.lit("reduced"))
    )


def same_rate_control(canonical: str | Column) -> Column:
    """The untreated control label at the same nitrogen rate as ``canonical``."""
    r = rate_of(canonical)
    return (
        F.when(r == "full", F.lit(FULL_CONTROL))
        .when(r == "reduced", F.lit(REDUCED_CONTROL))
    )


def exact_sum(c: str | Column) -> Column:
    """Sum in exact decimal arithmetic (aggregate)."""
    return F.sum(col(c).cast(EXACT))


def exact_mean(c: str | Column) -> Column:
    """Mean of non-NULL values, summed exactly and divided once (aggregate).

    The result does not depend on row order or partitioning, and equals the
    same recipe in other SQL engines bit for bit.
    """
    return F.try_divide(exact_sum(c).cast("double"), F.count(col(c)).cast("double"))


# Binary places kept of what a value loses when it is rounded to EXACT.
REST_PLACES = 80


def ratio_mean(c: str | Column) -> Column:
    """Mean of non-NULL values with any number of decimals (aggregate), whatever the row order and partitioning.

    Each value is summed as its EXACT part and the rest, both in whole
    arithmetic. Equal values have exactly that value as their mean.
    """
    x = col(c)
    whole = x.cast(EXACT)
    rest = F.floor((x - whole.cast("double")) * float(1 << REST_PLACES)).cast("decimal(38,0)")
    total = F.sum(whole).cast("double") + F.sum(rest).cast("double") / float(1 << REST_PLACES)
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.try_divide(total, F.count(x).cast("double")))


def pct_of(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den``, NULL when ``den`` is NULL or 0."""
    d = col(den)
    return F.when(d != 0, F.lit(100.0) * col(num) / d)


def sign_label(c: str | Column, pos: str = "higher", neg: str = "lower", zero: str = "equal") -> Column:
    v = col(c)
    return F.when(v > 0, F.lit(pos)).when(v < 0, F.lit(neg)).when(v == 0, F.lit(zero))


def round_half_away(c: str | Column, places: int) -> Column:
    """Display rounding, half away from zero on the decimal value (59.575 -> 59.6, 60.15 -> 60.2)."""
    return F.round(col(c).cast(EXACT), places).cast("double")


def page_number(file_name: str | Column) -> Column:
    """Page number in a summary file name, from the first ``page<digits>_page_summary.txt``; 9999 otherwise."""
    digits = F.regexp_extract(col(file_name), r"page(\d+)_page_summary\.txt", 1)
    return F.coalesce(F.when(digits != "", digits).try_cast("int"), F.lit(9999))


# A run of characters none of which is whitespace, as a regular-expression class.
NON_WHITESPACE_RUN = "[^" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(col(c), F.lit(NON_WHITESPACE_RUN)).cast("int")


def normalize_newlines(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "\r\n", "\n")


def utc_wall_time(ts) -> Column:
    """A ``timestamp_ntz`` literal for a UTC instant, comparable with the stored naive UTC timestamps.

    Built from text, so it does not depend on the session or process time zone;
    an aware datetime is converted to UTC first.
    """
    import datetime as dt

    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
