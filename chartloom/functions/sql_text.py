"""Render portable SQL statements from CSV fields.

Types are ranked from narrowest to widest, so a column's inferred type is the maximum rank of its fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.values import TYPE_PATTERNS, format_sql, full_match_sql

EMPTY, INTEGER, REAL, TEXT = range(4)

NUMERIC_TYPES = {"bigint": "INTEGER", "double": "REAL"}

# Two comments, a DROP and a CREATE precede each table's INSERT statements.
PREAMBLE_STATEMENT_COUNT = 4


def type_rank_sql(field: str) -> str:
    """Return SQL for the rank of the narrowest type that can represent ``field``."""
    return f"""CASE WHEN {field} IS NULL OR {field} = '' THEN {EMPTY}
        WHEN NOT {full_match_sql(field, TYPE_PATTERNS["double"])} THEN {TEXT}
        WHEN contains({field}, '.') THEN {REAL} ELSE {INTEGER} END"""


def type_name(rank: Column) -> Column:
    """Map a type rank to its SQL type name. Columns with no values default to ``TEXT``."""
    return (
        F.when(rank == INTEGER, "INTEGER").when(rank == REAL, "REAL").otherwise("TEXT")
    )


def quote_identifier_if_needed(name: Column) -> Column:
    """Double-quote a table or column name unless it is a plain identifier of letters, digits and underscores."""
    quoted_name = F.concat(
        F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(name.rlike(r"\A[A-Za-z_]\w*\z"), name).otherwise(quoted_name)


def sql_literal(field: Column, rank: Column) -> Column:
    """Render a field as a SQL literal: ``NULL`` if empty, unquoted for numeric types, else a single-line string."""
    escaped = F.replace(
        F.replace(field, F.lit("'"), F.lit("''")), F.lit("\n"), F.lit(" ")
    )
    value = F.when(rank.isin(INTEGER, REAL), field).otherwise(
        F.concat(F.lit("'"), escaped, F.lit("'"))
    )
    return F.when(field != "", value).otherwise("NULL")


def preamble_statements(
    patient_id_col: str, table_col: str, names_col: str, ranks_col: str
) -> Column:
    """Build the comments and DDL that precede a patient's ``INSERT`` statements. Arguments are column names."""
    column_defs = F.zip_with(
        names_col, ranks_col, lambda name, rank: F.concat_ws(" ", name, type_name(rank))
    )
    single_line_id = F.translate(patient_id_col, "\r\n", "  ")
    return F.array(
        F.format_string("-- TABLE FOR PATIENT: %s", single_line_id),
        F.format_string("DROP TABLE IF EXISTS %s;", table_col),
        F.format_string(
            "CREATE TABLE %s (\n    %s\n);",
            table_col,
            F.array_join(column_defs, ",\n    "),
        ),
        F.format_string("-- DATA FOR PATIENT: %s", single_line_id),
    )


def insert_prefix(table_col: str, names_col: str) -> Column:
    """Build the ``INSERT INTO ... VALUES (`` prefix, which is reusable across rows with the same columns."""
    return F.concat(
        F.lit("INSERT INTO "),
        table_col,
        F.lit(" ("),
        F.array_join(names_col, ", "),
        F.lit(") VALUES ("),
    )


def insert_statement(
    prefix: Column | str, fields: Column | str, ranks_col: str
) -> Column:
    """Build the ``INSERT`` statement for one record."""
    return F.concat(
        prefix,
        F.array_join(F.zip_with(fields, ranks_col, sql_literal), ", "),
        F.lit(");"),
    )


def typed_literal_sql(value: str, data_type: str) -> str:
    """Return SQL that renders a typed literal: ``NULL`` if null, NaN or empty, unquoted if numeric, else quoted."""
    text = format_sql(value, data_type)
    if data_type == "string":
        return rf"""IF({text} != '', "'" || replace(replace({text}, "'", "''"), '\n', ' ') || "'", 'NULL')"""
    if data_type == "double":
        # SQL has no infinity literal, but databases that support infinity parse an overflowing number as infinite.
        return f"coalesce(replace({text}, 'Infinity', '9e999'), 'NULL')"
    return (
        f"coalesce({text}, 'NULL')"
        if data_type in NUMERIC_TYPES
        else f"""coalesce("'" || {text} || "'", 'NULL')"""
    )
