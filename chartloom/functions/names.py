"""Naming rules for headers, patient keys, folders and SQL identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.schema import RESOURCES

# Join keys, which are not renamed when a file's columns are prefixed.
UNPREFIXED_NAMES = ("patient_id", "id", "patient", "Id", "PATIENT", "PATIENTID")

# Candidate patient key columns in priority order. A primary key is the patient key only in the patients table.
PATIENT_KEY_NAMES = ("patient_id", "PATIENTID", "PATIENT", "patient", "patients_Id")
OWN_ID_NAMES = ("id", "Id")

# Alternative lookup order that tries primary keys early, so it would partition encounters by encounter id.
ID_FIRST_KEY_NAMES = ("patient_id", "id", "Id", "PATIENTID", "PATIENT", "patients_Id")

# Characters replaced with underscores in SQL table and column names.
TABLE_NAME_SEPARATORS = "- "
COLUMN_NAME_SEPARATORS = "- ."

MERGED_FILE = "merged_patient_data.csv"
BACKUP_FILE = "merged_patient_data_backup.csv"

PATIENT_FILE_PATH = r"\Apatients/patient_([^/]+)/([^/]+)\z"
RESOURCE_FILE_PATH = r"\A([^/]+)/([^/]+)\.csv\z"

_ESCAPED_IN_FOLDER_NAMES = "%/\\\0"
_RESOURCE_PREFIXES = rf"\A(({'|'.join(RESOURCES)})_)\1*+"


def is_quotable(name: str) -> bool:
    """Check whether ``name`` is safe to quote in SQL. Spark substitutes ``${...}`` variables even inside quotes."""
    return "${" not in name


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    if not is_quotable(name):
        raise InputError(f"{name!r} cannot be the name of a column or table.")
    return "`" + name.replace("`", "``") + "`"


def plain_name(name: str) -> str:
    """Sanitize ``name`` by replacing everything except ASCII letters and digits with underscores."""
    return re.sub(r"\W", "_", name, flags=re.ASCII) or "_"


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return a unique column or view name for each of ``names``, preserving order.

    Spark identifiers are case-insensitive, so names that collide ignoring case get a numeric suffix, e.g. ``ward_2``.
    """
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        sanitized = name.replace("${", "_{")
        candidates = chain(
            [sanitized], (f"{sanitized}_{suffix}" for suffix in count(2))
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def text_literal(text: str) -> str:
    """Render ``text`` as a Spark SQL string literal, escaping quotes and preventing variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Return a literal array of strings."""
    return F.expr(
        f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"
    )


def unprefixed_name(name: Column, resource: Column | str) -> Column:
    """Strip all leading ``<resource>_`` prefixes from ``name``. The resource may vary by row."""
    # A backreference keeps the regex constant across rows. Resources are file names, so "/" is a safe delimiter.
    return F.regexp_replace(
        F.concat(resource, F.lit("_/"), name), r"\A([^/]*)/\1*+", ""
    )


def prefixed_name(
    name: Column, resource: Column | str, exclude: Sequence[str] = UNPREFIXED_NAMES
) -> Column:
    """Return ``name`` with exactly one ``<resource>_`` prefix, or unchanged if it is in ``exclude``."""
    prefixed = F.concat(resource, F.lit("_"), unprefixed_name(name, resource))
    return F.when(
        F.array_contains(string_array_literal(exclude), name), name
    ).otherwise(prefixed)


def single_prefix(name: Column) -> Column:
    """Deduplicate a repeated resource prefix in a merged file's column name."""
    return F.regexp_replace(name, _RESOURCE_PREFIXES, "$1")


def first_present(names: Column | str, candidates: Sequence[str]) -> Column:
    """Return the first of ``candidates`` found in the ``names`` array, or null if there is no match."""
    return F.get(
        F.filter(
            string_array_literal(candidates), lambda name: F.array_contains(names, name)
        ),
        0,
    )


def patient_key_name(names: Column | str, resource_col: str) -> Column:
    """Return the name of the patient key column, or null if the file has none."""
    primary_key = F.when(
        F.col(resource_col) == "patients", first_present(names, OWN_ID_NAMES)
    )
    return F.coalesce(first_present(names, PATIENT_KEY_NAMES), primary_key)


def patient_id_from_path(path: Column | str) -> Column:
    """The id in ``patients/patient_<id>/<file>``; null for any other path."""
    return F.nullif(F.regexp_extract(path, PATIENT_FILE_PATH, 1), F.lit(""))


def patient_file_path(patient_id: Column | str, file_name: Column) -> Column:
    """Build the path to a file in a patient's folder, percent-encoding the id to prevent path traversal."""
    segment = patient_id
    for char in _ESCAPED_IN_FOLDER_NAMES:
        segment = F.replace(segment, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.concat(F.lit("patients/patient_"), segment, F.lit("/"), file_name)


def decode_patient_id_from_path(path: Column | str) -> Column:
    """Decode the original patient id from a path built by :func:`patient_file_path`."""
    patient_id = patient_id_from_path(path)
    for char in reversed(_ESCAPED_IN_FOLDER_NAMES):
        patient_id = F.replace(patient_id, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return patient_id


def escape_dot_segment(path: Column | str) -> Column:
    """Prefix ``path`` with ``%`` if its first folder is ``.``, ``..`` or an already escaped form of either."""
    return F.regexp_replace(path, r"\A%*\.\.?/", "%$0")


def table_name(patient_id: Column | str) -> Column:
    """Build a patient's table name for use in a SQL script."""
    return F.concat(
        F.lit("patient_"), _replace_separators(patient_id, TABLE_NAME_SEPARATORS)
    )


def sql_column_name(name: Column) -> Column:
    """Normalize a column name for use in a SQL script."""
    return _replace_separators(name, COLUMN_NAME_SEPARATORS)


def _replace_separators(text: Column | str, separators: str) -> Column:
    for separator in separators:
        text = F.replace(text, F.lit(separator), F.lit("_"))
    return text
