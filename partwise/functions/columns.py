"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation and never calls
Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit-price bucket edges: a price's bucket is how many of these are <= it.
PRICE_BUCKET_EDGES = [
    1, 1.5, 2.5, 4, 6, 10, 15, 20, 30, 50, 65, 80, 100, 125, 150, 200, 250, 300, 350,
    400, 450, 500, 600, 700, 800, 900, 1000, 1100, 1200, 1300, 1400, 1500, 1600, 1700,
    1800, 1900, 2000,
]

# Part quantity label edges.
QUANTITY_EDGES = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100, 500]

# Project part-count and total-quantity label edges.
PART_COUNT_EDGES = [1, 4, 11, 20]
TOTAL_QUANTITY_EDGES = [0, 1, 10, 30, 100, 200]

# Manufacturer country text to ISO code; exact matches only, anything else is null.
COUNTRY_ISO = {
    "IL": "IL", "CN": "CN", "HU": "HU", "US": "US", "TR": "TR", "TW": "TW",
    "KP": "KP", "MX": "MX", "AF": "AF", "IN": "IN", "SV": "SV", "HK": "HK",
    "KR": "KR", "IT": "IT", "TH": "TH", "VN": "VN", "GB": "GB", "RS": "RS",
    "India": "IN", "Israel": "IL", "China": "CN", "Afghanistan": "AF",
    "El Salvador": "SV", "Hong Kong": "HK",
}

LOG_OF_NON_POSITIVE = -999999.0
MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c: str | Column) -> Column:
    """NaN becomes null, so comparisons treat it as missing (Spark orders NaN highest)."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def exponential_edges(n: int) -> list[int]:
    """Edges 0, 1, 2, 4, ..., 2**(n-1)."""
    return [0] + [2 ** i for i in range(n)]


def _edge_text(e: float) -> str:
    return str(int(e)) if float(e).is_integer() else repr(float(e))


def interval_label(value: str | Column, edges: Sequence[float]) -> Column:
    """Label a number by sorted edges: '<first', '[lo-hi)' or '>=last'.

    Null and NaN give null.  The edges are literals, so the whole label is a
    constant-folded CASE expression.
    """
    v = null_nan(value)
    edges = sorted(edges)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    expr = expr.when(v < edges[0], F.lit(f"<{_edge_text(edges[0])}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(v < hi, F.lit(f"[{_edge_text(lo)}-{_edge_text(hi)})"))
    return expr.otherwise(F.lit(f">={_edge_text(edges[-1])}"))


def exponential_label(value: str | Column, n: int) -> Column:
    """``interval_label`` over 0, 1, 2, 4, ..., 2**(n-1)."""
    return interval_label(value, exponential_edges(n))


def price_bucket(price: str | Column) -> Column:
    """How many price edges are <= the price (0 to 37); -1 lands in 0."""
    p = null_nan(price)
    total = sum((F.when(p >= F.lit(float(e)), 1).otherwise(0) for e in PRICE_BUCKET_EDGES),
                F.lit(0))
    return F.when(p.isNotNull(), total).otherwise(F.lit(0)).cast("int")


def decode_id_list(text: str | Column) -> Column:
    """Decode an id-list attribute into ``array<bigint>``.

    Accepts PHP-serialized arrays (``a:2:{i:0;s:3:"101";i:1;i:102;}``, string
    or int elements, returned in index order), bracketed or bare comma lists
    (``[1, 2]``, ``1,2``) and bare digits.  Null, blank, ``''`` and
    ``a:0:{}`` give ``[]``.  Repeats are kept; non-integer elements drop out.
    """
    t = F.trim(col_(text))
    entries = F.regexp_extract_all(t, F.lit(r'i:\d+;(?:i:-?\d+|s:\d+:"[^"]*")'), 0)
    serialized = F.transform(
        F.array_sort(F.transform(entries, lambda e: F.struct(
            F.regexp_extract(e, r"^i:(\d+);", 1).try_cast("bigint").alias("pos"),
            F.regexp_extract(e, r'^i:\d+;(?:i:|s:\d+:")(-?\d+)"?$', 1)
            .try_cast("bigint").alias("id")))),
        lambda s: s["id"])
    stripped = F.regexp_replace(t, r"^\[|\]$", "")
    plain = F.transform(F.split(stripped, ","), lambda e: F.trim(e).try_cast("bigint"))
    decoded = F.when(t.startswith("a:"), serialized).otherwise(plain)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<bigint>")) \
        .otherwise(F.array_compact(decoded))


def token_count(text: str | Column) -> Column:
    """Number of comma-separated tokens; '' gives 1 and null gives 0."""
    return F.when(col_(text).isNull(), 0).otherwise(F.size(F.split(col_(text), ",", -1))).cast("int")


def to_int_or(c: str | Column, default: int | None, dtype: str = "int") -> Column:
    """Integer text to an integer; non-integers and null give ``default``."""
    parsed = F.trim(col_(c)).try_cast(dtype)
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast(dtype))


def truncated_long(c: str | Column) -> Column:
    """Numeric text truncated toward zero; unparsable gives null."""
    d = F.trim(col_(c)).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) < 9.2e18), d.cast("bigint"))


def calendar_parts(ts: str | Column, prefix: str) -> dict[str, Column]:
    """Year, month, day and two month labels; a missing time gives 0s and '0-0'."""
    t = col_(ts)
    return {
        f"{prefix}_year": F.coalesce(F.year(t), F.lit(0)),
        f"{prefix}_month": F.coalesce(F.month(t), F.lit(0)),
        f"{prefix}_day": F.coalesce(F.dayofmonth(t), F.lit(0)),
        f"{prefix}_year_month": F.coalesce(
            F.concat_ws("-", F.year(t).cast("string"), F.month(t).cast("string")), F.lit("0-0")),
        f"{prefix}_Ym": F.coalesce(F.date_format(t, "yyyy-MM"), F.lit("0-0")),
    }


def year_month(ts: str | Column, missing: str | None = None) -> Column:
    """'yyyy-MM' text of a time, ``missing`` when the time is null."""
    label = F.date_format(col_(ts), "yyyy-MM")
    return label if missing is None else F.coalesce(label, F.lit(missing))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end, floored (so 14 hours earlier gives -1)."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def parse_day(text: str | Column) -> Column:
    """``yyyyMMdd`` text to a midnight timestamp; invalid text gives null."""
    t = F.trim(col_(text))
    ok = t.rlike(r"^\d{8}$")
    return F.when(ok, F.try_to_timestamp(t, F.lit("yyyyMMdd"))).cast("timestamp_ntz")


def country_iso(country: str | Column) -> Column:
    """Exact lookup in ``COUNTRY_ISO``; other text and null give null."""
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_ISO.items() for x in kv])
    return F.try_element_at(mapping, col_(country))


def log_volume(v: str | Column) -> Column:
    v = col_(v)
    return F.when(v > 0, F.ln(v)).otherwise(F.lit(LOG_OF_NON_POSITIVE))


def cube_root(v: str | Column) -> Column:
    return F.pow(col_(v), F.lit(1.0 / 3.0))


def log_log_volume(v: str | Column) -> Column:
    """ln(ln v): -999999 for v <= 0 and null where ln v <= 0."""
    v = col_(v)
    return F.when(v <= 0, F.lit(LOG_OF_NON_POSITIVE)).when(F.ln(v) > 0, F.ln(F.ln(v)))


def render_set(values: str | Column) -> Column:
    """Distinct values as sorted text ``[a, b]``; an empty array gives ``[]``."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(F.array_distinct(col_(values))), ", "),
                    F.lit("]"))


def tolerance_bands(t: str | Column) -> dict[str, Column]:
    """Band membership flags: >= 0.1, [0.01, 0.1) and < 0.01 (null in none)."""
    t = null_nan(t)
    return {
        "01": t >= 0.1,
        "001": (t >= 0.01) & (t < 0.1),
        "0001": t < 0.01,
    }


def parse_float_set(text: str | Column) -> Column:
    """Text such as ``[1.0, 2.5]`` to a sorted ``array<double>`` of distinct values.

    For sets stored as text (for example by an export that wrote them with
    ``render_set``): ``[]`` gives an empty array and malformed text gives null.
    """
    parsed = F.from_json(F.trim(col_(text)), "array<double>")
    ok = F.trim(col_(text)).rlike(r"^\[.*\]$") & F.try_parse_json(F.trim(col_(text))).isNotNull()
    return F.when(ok, F.array_sort(F.array_distinct(parsed)))
