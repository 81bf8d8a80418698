"""Column expressions: parsing, rounding, deviation, bands and key helpers.

Everything here builds a native Spark ``Column``, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"

# Prefix the load tool writes before the exception of a failed connection.
NON_HTTP_PREFIX = "Non HTTP response code"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_sample_condition() -> Column:
    """A log line is a usable sample when its time, duration and flag exist."""
    return (F.col("start_ms").isNotNull() & F.col("elapsed_ms").isNotNull()
            & F.col("success").isNotNull())


# A plain decimal number, optionally signed and with an exponent ("1.5", "-2", "1e3").
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_percent(c) -> Column:
    """'1.50%', ' 1.5 ' and '1.5' all give 1.5; blank or unreadable text gives null.

    Every '%' is removed and surrounding white space trimmed; only decimal
    number text is read, so words such as 'NaN' or 'Infinity' give null too.
    """
    text = F.regexp_replace(F.regexp_replace(col_(c).cast("string"), "%", ""),
                            r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")) \
        .otherwise(F.lit(None).cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL, so comparisons treat it as unknown."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round2(c) -> Column:
    """Round half to even at 2 decimals on the binary value, like numpy.

    ``rint(x * 100) / 100`` keeps 1.015 (stored as 1.01499...) at 1.01 and
    adding 0.0 removes negative zero.  Infinities pass through unchanged.
    """
    c = col_(c)
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def p90_difference(previous, current) -> Column:
    """previous - current: negative means the current release is slower."""
    return col_(previous) - col_(current)


def deviation_pct(previous, current) -> Column:
    """(previous - current) / current * 100, with the zero cases spelled out.

    current = 0 gives +Infinity, -Infinity or null for a positive, negative or
    zero difference; any null input gives null.
    """
    prev, cur = col_(previous), col_(current)
    diff = prev - cur
    return (F.when(prev.isNull() | cur.isNull(), F.lit(None).cast("double"))
            .when(cur == 0,
                  F.when(diff > 0, F.lit(float("inf")))
                  .when(diff < 0, F.lit(float("-inf")))
                  .otherwise(F.lit(None).cast("double")))
            .otherwise(diff / cur * F.lit(100.0)))


def label_status(errors_5xx, deviation, threshold: float = -10.0) -> Column:
    """PASS iff the label had no server error and did not slow down too much."""
    ok = (col_(errors_5xx) == 0) & (col_(deviation) >= F.lit(threshold))
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def deviation_band(rounded_deviation, threshold: float = -10.0) -> Column:
    """red below the threshold, amber up to (not including) 0, else green."""
    d = col_(rounded_deviation)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d < F.lit(threshold), F.lit("red"))
            .when(d < 0, F.lit("amber"))
            .otherwise(F.lit("green")))


def verdict_strict(error_pct, total_5xx, max_error_pct: float = 1.0,
                   max_server_errors: int = 1) -> Column:
    """PASS iff both the error percentage and the 5xx total are within limits."""
    ok = (col_(error_pct) <= F.lit(max_error_pct)) & \
        (col_(total_5xx) <= F.lit(max_server_errors))
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def verdict_lenient(error_pct, total_5xx, max_error_pct: float = 1.0,
                    max_server_errors: int = 1) -> Column:
    """FAIL only when both the error percentage and the 5xx total are over."""
    bad = (col_(error_pct) > F.lit(max_error_pct)) & \
        (col_(total_5xx) > F.lit(max_server_errors))
    return F.when(bad, F.lit(FAIL)).otherwise(F.lit(PASS))


def verdict_band(verdict) -> Column:
    v = col_(verdict)
    return F.when(v == PASS, F.lit("green")).when(v == FAIL, F.lit("red"))


def path_segment(path, index: int) -> Column:
    """The 1-based ``index``-th '/'-separated segment of a path, or null."""
    return F.get(F.split(col_(path), "/"), index - 1)


def parent_prefix(key) -> Column:
    """The key up to and including its last '/', or '' when it has none."""
    return F.regexp_extract(col_(key), r"(?s)^(.*/)", 1)


def top_folder(key) -> Column:
    """Text before the first '/', or '' for keys at the top level."""
    k = col_(key)
    return F.when(F.instr(k, "/") > 0, F.substring_index(k, "/", 1)).otherwise(F.lit(""))


def utc_format(spark: SparkSession, ts, fmt: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    c = col_(ts)
    if zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        c = F.to_utc_timestamp(c, zone)
    return F.date_format(c, fmt)


def stamp(spark: SparkSession, ts) -> Column:
    """yyyyMMddHHmmss in UTC: the time part of stored report and summary keys."""
    return utc_format(spark, ts, "yyyyMMddHHmmss")


def server_error(code, codes=("500", "501", "502", "503")) -> Column:
    """True when the response code is one of the server-error codes (exact text)."""
    return col_(code).isin(list(codes))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 for none)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def code_class(code) -> Column:
    """2xx/3xx/4xx/5xx for three-digit HTTP codes, non_http, else other."""
    c = col_(code)
    return (F.when(c.rlike("^[2-5][0-9][0-9]$"),
                   F.concat(F.substring(c, 1, 1), F.lit("xx")))
            .when(c.startswith(NON_HTTP_PREFIX), F.lit("non_http"))
            .otherwise(F.lit("other")))


def url_template(url) -> Column:
    """Endpoint template of a URL: path only, query cut, numeric segments -> {id}."""
    u = col_(url)
    # The path of an absolute URL starts at the first '/' after '://'.
    abs_path = F.regexp_extract(u, r"(?s)^.*?://[^/]*(/.*)?$", 1)
    path = F.when(F.instr(u, "://") > 0, abs_path).otherwise(u)
    path = F.regexp_extract(path, r"(?s)^([^?]*)", 1)
    path = F.regexp_replace(path, r"(?<=/)[0-9]+(?=/|$)", "{id}")
    return F.when(path == "", F.lit("/")).otherwise(path)


def message_key(message) -> Column:
    """First line of a failure message, trimmed, with digit runs masked as '#'."""
    first = F.regexp_extract(col_(message), r"^([^\r\n]*)", 1)
    first = F.regexp_replace(first, r"^\s+|\s+$", "")
    return F.regexp_replace(first, "[0-9]+", "#")


def power_of_two_floor(v) -> Column:
    """Largest power of two not above v (v >= 2), computed exactly from bits."""
    c = col_(v).cast("long")
    # bin() gives the exact bit length; 2.0 ** n is exact for these n.
    return F.pow(F.lit(2.0), F.length(F.bin(c)) - 1).cast("long")
