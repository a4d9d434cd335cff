"""Parse CSV files stored in a string column and serialize CSV records.

Spark's CSV reader requires a single header per scan and does not expose a record's field count. Each patient
file has its own header and ragged records must be detected, so the text is parsed with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching in linear time and constant stack space, even for very long notes.
_QUOTED = r'"[^"]*+"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|\r(?!\n))++'
_FIELD_AND_COMMA = rf'((?:[^",]++|{_QUOTED})*+),'
_HEADER_LINE = r"\A\x{feff}?([^\r\n]*)"


def header_line(file_text: Column | str) -> Column:
    """Return the first line without its byte-order mark or line ending, or an empty string for an empty file."""
    return F.regexp_extract(F.substring_index(file_text, "\n", 1), _HEADER_LINE, 1)


def header_names(file_text: Column | str) -> Column:
    """Return the raw column names from the header, or an empty array for an empty file."""
    return F.array_remove(F.split(header_line(file_text), ","), "")


def replace_header(file_text: str, names: Column | str) -> Column:
    """Replace the header with ``names``, leaving the rest of the file byte-for-byte unchanged."""
    return F.concat(
        F.array_join(names, ","), F.regexp_replace(file_text, _HEADER_LINE, "")
    )


def split_lines(file_text: Column | str) -> Column:
    """Split a file into its raw header and records, dropping blank lines and preserving quoted line breaks."""
    return F.regexp_extract_all(file_text, F.lit(_RECORD), 0)


def split_records(file_text: Column | str) -> Column:
    """Split a file into raw records, excluding the header."""
    return F.filter(split_lines(file_text), lambda _, index: index > 0)


def count_records(file_text: Column | str) -> Column:
    """Count the records in a file, excluding the header."""
    return F.greatest(F.regexp_count(file_text, F.lit(_RECORD)) - 1, F.lit(0)).cast(
        "bigint"
    )


def split_fields_sql(record: str) -> str:
    """Return SQL that splits a record into unquoted fields, with a fast path for the common case of no quotes."""
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quote_aware_split = f"transform(regexp_extract_all({record} || ',', r'{_FIELD_AND_COMMA}', 1), f -> {unquoted})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def split_fields(record_col: str) -> Column:
    """Split the raw record in ``record_col`` into unquoted fields."""
    return F.expr(split_fields_sql(record_col))


def quote_field_sql(text: str) -> str:
    """Return SQL that quotes ``text`` as a CSV field only if it contains a comma, quote or line break."""
    needs_quoting = " OR ".join(
        f"contains({text}, '{char}')" for char in (",", '"', r"\n", r"\r")
    )
    return f"""IF({needs_quoting}, '"' || replace({text}, '"', '""') || '"', {text})"""


def join_fields(fields_col: str) -> Column:
    """Serialize an array column as a CSV record. A single empty field is quoted to avoid writing a blank line."""
    line = f"array_join(transform({fields_col}, f -> IF(f = '', f, {quote_field_sql('f')})), ',', '')"
    return F.expr(f"""IF({fields_col} = array(''), '""', {line})""")


def non_empty_fields_map(names_col: str, fields_col: str) -> Column:
    """Map column names to a record's non-empty fields. Both arguments name array columns of equal length."""
    return F.expr(
        f"map_from_entries(filter(arrays_zip({names_col}, {fields_col}), cell -> cell.{fields_col} != ''))"
    )
