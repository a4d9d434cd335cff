"""Read and write whole tables as CSV."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.errors import InputError
from chartloom.functions.csv_text import split_fields
from chartloom.functions.names import (
    make_unique_names,
    plain_name,
    quoted,
    text_literal,
)
from chartloom.functions.values import TIMESTAMP_FORMAT, clean_code_sql, parse_sql
from chartloom.operators.columns import compute_once, find_patient_key, strip_prefix
from chartloom.operators.profiling import profile_types
from chartloom.schema import CODE_COLUMNS, LINE_NO, RESOURCES, Field, Resource
from chartloom.session import run_concurrently
from chartloom.sources.csv_records import read_csv_records
from chartloom.sources.storage import list_child_names, materialize, get_shared_folder

log = logging.getLogger(__name__)

QUARANTINE_SETTING = "spark.chartloom.quarantineDir"

# Follow RFC 4180 instead of Spark's defaults, which escape quotes with a backslash and trim values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}

_SPARK_TYPES = {"INTEGER": "bigint", "REAL": "double", "TEXT": "string"}

# Values that may not round-trip through a numeric type: a leading zero, or enough digits to overflow a 64-bit integer.
_NUMERIC_ID_PATTERN = r"\A-?(?:0[0-9]|[0-9]{19})"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the folder ``path`` with UTF-8 CSV files, including a header and writing nulls as empty fields."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n"
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by :func:`write_csv`, failing if a header or value does not match ``schema``."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_resource(spark: SparkSession, path: str, resource: str) -> DataFrame:
    """Read a resource's CSV file, or a folder of part files with the same header, adding ``line_no`` in file order.

    Known resources use their declared schema, regardless of header prefixes or patient key spelling. A trailing
    ``.0`` is stripped from their codes, and extra columns are appended as strings. Other tables keep their column
    names, and a column is inferred as numeric if all its values are numeric.

    Records with the wrong field count or a type mismatch are quarantined, with a warning, in
    a new folder under ``spark.chartloom.quarantineDir``, by default under ``spark.checkpoint.dir``.
    """
    header, records = read_csv_records(spark, path)
    records = compute_once(records, "fields", split_fields("raw"))
    is_ragged = f"size(fields) != {len(header)}"
    if resource in RESOURCES:
        field_indices = _map_declared_columns(header, RESOURCES[resource])
    else:
        field_indices = _infer_columns(
            header,
            records.where(f"NOT ({is_ragged})"),
            find_patient_key(header, resource),
        )

    value_exprs, type_checks = [], []
    for field, index in field_indices.items():
        raw = f"get(fields, {index})"
        value = parse_sql(raw, field.data_type)
        is_code = resource in RESOURCES and field.name in CODE_COLUMNS
        value_exprs.append(
            f"{clean_code_sql(value) if is_code else value} AS {quoted(field.name)}"
        )
        if field.data_type != "string":
            type_checks.append(
                f"WHEN {raw} != '' AND {value} IS NULL THEN {text_literal(f'mistyped {field.csv_name}')}"
            )
    reason = (
        f"CASE WHEN {is_ragged} THEN 'ragged' {' '.join(type_checks)} END AS reason"
    )
    validated = records.selectExpr(
        f"struct({', '.join([LINE_NO, *value_exprs])}) AS row", reason, "raw"
    )
    validated = materialize(
        validated.selectExpr("row", "reason", "IF(reason IS NULL, NULL, raw) AS raw")
    )
    _quarantine_records(
        validated.where("reason IS NOT NULL").select(f"row.{LINE_NO}", "reason", "raw"),
        path,
        resource,
    )
    return validated.where("reason IS NULL").select("row.*")


def load_resources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every ``<resource>.csv`` directly in ``folder`` and register each as a temporary view of that name."""
    names = [
        name.removesuffix(".csv")
        for name in list_child_names(spark, folder)
        if name.endswith(".csv")
    ]
    tables = run_concurrently(
        spark,
        [partial(read_resource, spark, f"{folder}/{name}.csv", name) for name in names],
    )
    for view, table in zip(make_unique_names(names), tables):
        table.createOrReplaceTempView(quoted(view))
    return dict(zip(names, tables))


def _map_declared_columns(header: list[str], resource: Resource) -> dict[Field, int]:
    """Map the declared fields, followed by any extra columns, to their header index (-1 if missing)."""
    key = find_patient_key(header, resource.name)
    if key is None and header:
        raise InputError(
            f"The file of {resource.name} has no patient key among its columns {header}."
        )
    unmatched = {
        index: strip_prefix(name, resource.name) for index, name in enumerate(header)
    }
    field_indices = {}
    for field in resource.fields:
        if field.name == resource.key:
            field_indices[field] = header.index(key) if key else -1
        else:
            matches = (
                i
                for name in (field.csv_name, field.name)
                for i, column in unmatched.items()
                if column == name
            )
            field_indices[field] = next(
                (index for index in matches if header[index] != key), -1
            )
        unmatched.pop(field_indices[field], None)
    names = make_unique_names(
        unmatched.values(),
        taken=[LINE_NO, "", *(field.name for field in resource.fields)],
    )
    return field_indices | {
        Field(name, "string", header[index]): index
        for name, index in zip(names, unmatched)
    }


def _infer_columns(
    header: list[str], records: DataFrame, key: str | None
) -> dict[Field, int]:
    if not header:
        return {}
    # Replace ID-like values with a non-numeric placeholder so that their columns are inferred as strings.
    exprs = (
        f"IF(fields[{i}] RLIKE r'{_NUMERIC_ID_PATTERN}', 'identifier', fields[{i}]) AS `{i}`"
        for i in range(len(header))
    )
    types = {
        int(index): _SPARK_TYPES[name]
        for index, name in profile_types(records.selectExpr(*exprs)).collect()
    }
    return {
        Field(
            name, "string" if header[index] == key else types[index], header[index]
        ): index
        for index, name in enumerate(make_unique_names(header, taken=[LINE_NO, ""]))
    }


def _quarantine_records(rejected: DataFrame, path: str, resource: str) -> None:
    if count := rejected.count():
        spark = rejected.sparkSession
        quarantine_root = (
            spark.conf.get(QUARANTINE_SETTING, None)
            or f"{get_shared_folder(spark)}/quarantine"
        )
        folder = f"{quarantine_root}/{plain_name(resource)}-{uuid.uuid4().hex}"
        rejected.write.parquet(folder)
        log.warning(
            "%d records of %s do not fit its columns and are set aside in %s.",
            count,
            path,
            folder,
        )
