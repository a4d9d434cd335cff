"""Strict conversion between CSV text and typed values.

Spark's casts are lenient: they parse ``1d`` and `` 7.1`` as numbers and the lab code ``7101-4`` as a date.
Here a field is cast only if it fully matches the expected format. The ``*_sql`` functions return SQL strings,
since a projection of a few hundred columns is far cheaper to build from strings than from ``Column`` objects.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each non-string type. Spreadsheet tools may have appended ".0" to integers.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}(?:\.0)?",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DAY,
    "timestamp": _DAY + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}


def full_match_sql(text: str, pattern: str) -> str:
    """Return SQL that checks whether ``pattern`` matches all of ``text``, including any trailing line break."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def parse_sql(text: str, data_type: str) -> str:
    """Return SQL that parses ``text`` as ``data_type``, yielding null for empty or malformed values."""
    if data_type == "string":
        return f"IF({text} = '', NULL, {text})"
    value = f"substring_index({text}, '.', 1)" if data_type == "bigint" else text
    return f"IF({full_match_sql(text, TYPE_PATTERNS[data_type])}, TRY_CAST({value} AS {data_type}), NULL)"


def format_sql(value: str, data_type: str) -> str:
    """Return SQL that serializes ``value`` in the format accepted by :func:`parse_sql`. NaN becomes null."""
    if data_type == "string":
        return value
    if data_type == "timestamp":
        utc_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds({value}) * INTERVAL '1' SECOND"
        return f"replace(CAST({utc_ntz} AS STRING), ' ', 'T') || 'Z'"
    text = f"CAST({value} AS STRING)"
    if data_type != "double":
        return text
    # Spark uses scientific notation outside [0.001, 10,000,000), so expand those strings to plain decimals.
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    exponent = f"CAST(substring_index({text}, 'E', -1) AS INT)"
    sign = f"IF({value} < 0, '-', '')"
    fraction = (
        f"IF(length({digits}) > {exponent} + 1, substr({digits}, {exponent} + 2), '0')"
    )
    return f"""CASE WHEN abs({value}) >= 1e-3 AND abs({value}) < 1e7 OR abs({value}) IN (0, double('inf')) THEN {text}
        WHEN abs({value}) < 1 THEN {sign} || '0.' || repeat('0', -{exponent} - 1) || {digits}
        WHEN NOT isnan({value}) THEN {sign} || rpad({digits}, {exponent} + 1, '0') || '.' || {fraction} END"""


def clean_code_sql(code: str) -> str:
    """Return SQL that strips the trailing ``.0`` from a code that was previously stored as a float."""
    return f"IF(endswith({code}, '.0'), left({code}, length({code}) - 2), {code})"


def parse_column(column: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``. See :func:`parse_sql`."""
    return F.expr(parse_sql(column, data_type))


def clean_code(column: str) -> Column:
    """Strip one trailing ``.0`` from a code column."""
    return F.expr(clean_code_sql(column))


def blank_to_null_sql(value: str, data_type: str) -> str:
    """Return SQL that normalizes NaN and empty strings to null."""
    is_blank = {"string": f"{value} = ''", "double": f"isnan({value})"}.get(data_type)
    return f"IF({is_blank}, NULL, {value})" if is_blank else value


def canonical_value_sql(value: str, data_type: str) -> str:
    """Return SQL that normalizes negative zero and timestamps so that string equality matches value equality."""
    return {"double": f"({value} + 0.0D)", "timestamp": f"unix_micros({value})"}.get(
        data_type, value
    )


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``decimal(18,2)`` so that sums are independent of row order. Null becomes zero."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(18,2)")


def total(amount: Column | str) -> Column:
    """Sum an amount column, casting the inputs and the result with :func:`to_money`."""
    return to_money(F.sum(to_money(amount)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, as SQL engines do when comparing identifiers and patterns."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_like(text: Column | str, pattern: str) -> Column:
    """Match a ``LIKE`` pattern, ignoring ASCII case. Backslashes are matched literally."""
    return F.like(ascii_lower(text), ascii_lower(F.lit(pattern.replace("\\", "\\\\"))))


def contains_any(text: Column | str, *terms: str) -> Column:
    """Check whether ``text`` contains any of ``terms`` as a literal substring, ignoring ASCII case."""
    escaped_terms = (
        "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in term)
        for term in terms
    )
    return F.regexp_like(text, F.lit("(?i)" + "|".join(escaped_terms)))
