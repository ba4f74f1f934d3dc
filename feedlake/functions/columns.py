"""Column expressions shared by the jobs.

Every helper returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation and costs no
Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interaction types the platform knows.
INTERACTION_TYPES = ["view", "like", "dislike", "favorite", "share", "bookmark"]

# Shape an email address must have after normalising.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"

# White space removed around typed input (space, tab, line breaks, form feed, vertical tab).
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

MICROS_PER_DAY = 86_400_000_000


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of) -> Column:
    """A timestamp literal for the fixed evaluation time (UTC)."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def strict_json(c) -> Column:
    """Text that is exactly one well-formed JSON value, as a variant; null for any other text.

    The parser ignores what follows a value, so the text must also hold inside a
    list and as a field of an object: nothing but a single value passes both.
    An object that has a key twice counts as malformed, as it's unclear which value holds.
    """
    text = col_or_name(c)
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(listed.isNotNull(), F.try_variant_get(inside, "$.v", "variant"))


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, list, object or null; null for no value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "list").when(kind.startswith("OBJECT"), "object")
            .when(kind.isNotNull(), "number"))


def decode_json_list(c) -> Column:
    """JSON text holding a list -> its string elements in order, duplicates kept.

    Null, empty or malformed text and any JSON value that is not a list give
    an empty list.
    """
    elements = F.try_variant_get(strict_json(c), "$", "array<variant>")
    strings = F.filter(elements, lambda x: json_type(x) == "string")
    return F.coalesce(F.transform(strings, lambda x: F.try_variant_get(x, "$", "string")), F.array().cast("array<string>"))


def encode_json_list(c) -> Column:
    """A list column back to the JSON text the stored tables hold."""
    return F.to_json(col_or_name(c))


def trim_space(c) -> Column:
    """Remove spaces, tabs and line breaks at both ends."""
    return F.regexp_replace(col_or_name(c), _EDGE_SPACE, "")


def normalize_email(c) -> Column:
    return F.lower(trim_space(c))


def is_valid_email(normalized) -> Column:
    c = col_or_name(normalized)
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def age_days(created_at, as_of) -> Column:
    """Whole 24-hour periods from created_at to as_of, rounded down."""
    diff = F.unix_micros(as_of_literal(as_of)) - F.unix_micros(col_or_name(created_at))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def engagement_score(view_count, like_count, created_at, as_of) -> Column:
    """0 without views; else (likes/views*100 + views*0.1) * max(0.1, 1 - age/365). Null without a date."""
    views = F.coalesce(col_or_name(view_count), F.lit(0)).cast("double")
    likes = F.coalesce(col_or_name(like_count), F.lit(0)).cast("double")
    age = age_days(created_at, as_of).cast("double")
    factor = F.greatest(F.lit(0.1), F.lit(1.0) - age / F.lit(365.0))
    raw = ((likes / views) * F.lit(100.0) + views * F.lit(0.1)) * factor
    return F.when(age.isNotNull(), F.when(views == 0, F.lit(0.0)).otherwise(raw))


def quantize(c, scale: float = 1e6) -> Column:
    """Integer rank key: the value rounded to 1/scale, halves up."""
    return F.floor(col_or_name(c) * F.lit(scale) + F.lit(0.5)).cast("long")


def iso_text(c) -> Column:
    """ISO text YYYY-MM-DDTHH:MM:SS, with .ffffff only when microseconds are non-zero."""
    ts = col_or_name(c)
    frac = F.unix_micros(ts) % 1_000_000
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(frac == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"))
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    )


def iso_micros_text(c) -> Column:
    """ISO text without zone, always with microseconds (event envelopes)."""
    return F.date_format(col_or_name(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def like_term_rejected(term) -> Column:
    """A search term ending in a lone (unescaped) backslash cannot be matched."""
    return col_or_name(term).rlike(r"(^|[^\\])(\\\\)*\\$")


def like_term_pattern(term) -> Column:
    """Turn a typed term into a LIKE pattern for substring matching.

    ``%`` and ``_`` stay wildcards; a backslash makes the next character
    literal.  Spark rejects an escape before an ordinary character, so such
    escapes are dropped (the character is literal either way).
    """
    t = F.regexp_replace(col_or_name(term), r"(?s)(\\[%_\\])|\\(.)", "$1$2")
    return F.concat(F.lit("%"), t, F.lit("%"))


def truthy(value: Column) -> Column:
    """Truth of a JSON value held as a variant: null, false, 0, "" and empty containers are false."""
    text = F.try_variant_get(value, "$", "string")
    kind = json_type(value)
    return F.coalesce(F.when(kind == "string", text != "").when(kind == "boolean", text == "true")
                      .when(kind == "number", text.try_cast("double") != 0)
                      .when(kind.isin("list", "object"), ~text.isin("[]", "{}")), F.lit(False))
