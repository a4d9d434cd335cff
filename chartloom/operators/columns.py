"""Operators that only rename, select or filter columns. None of them triggers a shuffle.

Header names are case-sensitive (``Id`` is a key, ``ID`` is not) while Spark resolves names
case-insensitively, so columns are matched in Python and renamed by position.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.functions.names import (
    COLUMN_NAME_SEPARATORS,
    OWN_ID_NAMES,
    PATIENT_KEY_NAMES,
    UNPREFIXED_NAMES,
    quoted,
)
from chartloom.functions.values import matches_like
from chartloom.schema import PATIENT_ID, RESOURCES


def strip_prefix(name: str, resource: str) -> str:
    """Remove all leading ``<resource>_`` prefixes from ``name``."""
    return re.sub(rf"\A(?:{re.escape(resource)}_)+", "", name)


def prefix_columns(
    df: DataFrame, resource: str, keep: Sequence[str] = UNPREFIXED_NAMES
) -> DataFrame:
    """Prefix each column not in ``keep`` with ``<resource>_``. The operation is idempotent."""
    return df.toDF(
        *(
            c if c in keep else f"{resource}_{strip_prefix(c, resource)}"
            for c in df.columns
        )
    )


def find_patient_key(columns: Sequence[str], resource: str) -> str | None:
    """Return the name of the patient key column for ``resource``, or ``None`` if there is none."""
    candidates = PATIENT_KEY_NAMES + (OWN_ID_NAMES if resource == "patients" else ())
    if resource in RESOURCES:
        candidates += (RESOURCES[resource].key,)
    return next((name for name in candidates if name in columns), None)


def with_patient_key(df: DataFrame, resource: str, key: str | None = None) -> DataFrame:
    """Rename the ``key`` column (auto-detected by default) to ``patient_id`` and cast it to string."""
    key = key or find_patient_key(df.columns, resource)
    if key not in df.columns:
        raise InputError(
            f"Table {resource} has no patient key among its columns {df.columns}."
        )
    renamed = df.toDF(*(PATIENT_ID if c == key else c for c in df.columns))
    if dict(df.dtypes)[key] == "string":
        return renamed
    return renamed.withColumn(PATIENT_ID, renamed[PATIENT_ID].cast("string"))


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Make column names usable as unquoted SQL identifiers. Raises ``InputError`` if any names collide."""
    names = [
        re.sub(f"[{re.escape(COLUMN_NAME_SEPARATORS)}]", "_", c) for c in df.columns
    ]
    name_counts = Counter(name.lower() for name in names)
    collisions = [
        old for old, new in zip(df.columns, names) if name_counts[new.lower()] > 1
    ]
    if collisions:
        raise InputError(f"Columns {collisions} would have the same SQL name.")
    return df.toDF(*names)


def project(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``aliases``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    sources = (
        quoted(c) if c in existing_columns else "CAST(NULL AS STRING)" for c in aliases
    )
    return df.selectExpr(
        *(
            f"{source} AS {quoted(alias)}"
            for source, alias in zip(sources, aliases.values())
        )
    )


def search(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows whose ``column`` matches a ``LIKE`` pattern, ignoring ASCII case."""
    return df.where(matches_like(quoted(column), pattern))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Each union pads both inputs again, so they are combined as a balanced tree to keep the query plan shallow.
    """
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining its expression into filters or lambdas."""
    return df.withColumn(name, F.explode(F.array(value)))
