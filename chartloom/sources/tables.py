"""Read the resource tables in a data folder.

A resource is stored as ``ehr_<resource>.parquet`` or, in a raw export, as ``<resource>.csv``. Either may be a single
file or a folder of part files. Analyses select the declared resources and columns that they need; jobs that process
whole records use :func:`read_export`, which also reads undeclared resources and columns.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.errors import InputError
from chartloom.functions.names import make_unique_names, plain_name
from chartloom.operators.columns import find_patient_key, strip_prefix, with_patient_key
from chartloom.schema import LINE_NO, PATIENT_ID, POS, RESOURCE, RESOURCES
from chartloom.session import run_concurrently
from chartloom.sources.csv_files import read_resource
from chartloom.sources.storage import list_child_names, exists

log = logging.getLogger(__name__)

# Set to "true" for a site that does not export all ten resources. The patients table is always required.
ALLOW_MISSING_SETTING = "spark.chartloom.allowMissingTables"

_TABLE_FILE_REGEX = re.compile(r"ehr_(?P<parquet>.+)\.parquet|(?P<csv>[^._].*)\.csv")

# Internal column names of the record jobs, which undeclared resources and columns must not collide with.
_RESERVED_COLUMNS = (
    LINE_NO,
    PATIENT_ID,
    POS,
    RESOURCE,
    "patient",
    "patient_bucket",
    "held",
)


def table_path(data_dir: str, resource: str) -> str:
    """Return the path of the Parquet table for ``resource``."""
    return f"{data_dir}/ehr_{resource}.parquet"


def read_table(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    """Read one of the ten declared resources, keeping only its declared columns."""
    df = _read_declared_table(
        spark, data_dir, resource, with_others=resource == "patients"
    )
    extra_cols = df.columns[len(RESOURCES[resource].fields) + 1 :]
    return df.drop(*extra_cols) if extra_cols else df


def read_tables(
    spark: SparkSession, data_dir: str, resources: Iterable[str] = RESOURCES
) -> dict[str, DataFrame]:
    """Read the declared columns of each of ``resources`` into a dict keyed by resource name."""
    return {resource: read_table(spark, data_dir, resource) for resource in resources}


def read_export(
    spark: SparkSession, data_dir: str, all_columns: bool = True
) -> dict[str, DataFrame]:
    """Read every resource in the folder that has a patient key, with all its columns, sorted by resource name.

    Undeclared resource and column names are sanitized to letters, digits and underscores, and numbered on collision.
    An undeclared resource's key is renamed to ``patient_id``. Tables without a patient key are skipped with a warning.
    Jobs that need no extra columns from the declared resources can disable ``all_columns`` to skip schema inference.
    """
    matches = filter(
        None, map(_TABLE_FILE_REGEX.fullmatch, list_child_names(spark, data_dir))
    )
    extras = sorted(
        {match["parquet"] or match["csv"] for match in matches} - RESOURCES.keys()
    )
    # The patients table comes first so that its errors take precedence.
    read_declared = (
        partial(_read_declared_table, with_others=True) if all_columns else read_table
    )
    readers = {
        name: partial(read_declared, spark, data_dir, name)
        for name in ("patients", *RESOURCES)
    }
    for name, raw_name in zip(
        make_unique_names(
            map(plain_name, extras), taken=[*RESOURCES, *_RESERVED_COLUMNS]
        ),
        extras,
    ):
        readers[name] = partial(_read_undeclared_table, spark, data_dir, raw_name)
    tables = zip(readers, run_concurrently(spark, readers.values()))
    return {
        name: _sanitize_column_names(df, name)
        for name, df in sorted(tables)
        if df is not None
    }


def _read_declared_table(
    spark: SparkSession, data_dir: str, resource: str, with_others: bool
) -> DataFrame:
    spec = RESOURCES[resource]
    parquet_path = table_path(data_dir, resource)
    csv_path = f"{data_dir}/{resource}.csv"
    if exists(spark, parquet_path):
        if not with_others:
            return spark.read.schema(spec.ddl).parquet(parquet_path)
        file_schema = spark.read.parquet(parquet_path).schema
        declared_schema = StructType.fromDDL(spec.ddl)
        # With an explicit schema, a missing key column would read as null and silently orphan every row.
        if spec.key not in map(str.lower, file_schema.names):
            raise InputError(
                f"The table {parquet_path} has no key column '{spec.key}'."
            )
        extra_fields = (
            field
            for field in file_schema
            if field.name.lower() not in declared_schema.names
        )
        return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
            parquet_path
        )
    if exists(spark, csv_path):
        return read_resource(spark, csv_path, resource)
    if not exists(spark, data_dir):
        raise InputError(f"The data folder {data_dir} does not exist.")
    missing_message = (
        f"{data_dir} holds neither ehr_{resource}.parquet nor {resource}.csv."
    )
    if resource == "patients":
        raise InputError(missing_message)
    if spark.conf.get(ALLOW_MISSING_SETTING, "false").lower() != "true":
        raise InputError(
            f"{missing_message} Set {ALLOW_MISSING_SETTING} to true to read it as empty."
        )
    return spark.createDataFrame([], spec.ddl).limit(0)


def _read_undeclared_table(
    spark: SparkSession, data_dir: str, resource: str
) -> DataFrame | None:
    parquet_path = table_path(data_dir, resource)
    csv_path = f"{data_dir}/{resource}.csv"
    df = (
        spark.read.parquet(parquet_path)
        if exists(spark, parquet_path)
        else read_resource(spark, csv_path, resource)
    )
    if find_patient_key(df.columns, resource) is None:
        log.warning(
            "The table %s in %s has no patient key, so it is in no patient's record.",
            resource,
            data_dir,
        )
        return None
    if LINE_NO not in df.columns:
        raise InputError(
            f"The table {parquet_path} has no column {LINE_NO} to give its rows an order."
        )
    keyed_df = with_patient_key(df, resource)
    return keyed_df.selectExpr(
        f"bigint({LINE_NO}) AS {LINE_NO}",
        PATIENT_ID,
        f"* EXCEPT ({LINE_NO}, {PATIENT_ID})",
    )


def _sanitize_column_names(df: DataFrame, resource: str) -> DataFrame:
    fields = RESOURCES[resource].fields if resource in RESOURCES else ()
    fixed_cols = df.columns[: max(2, len(fields) + 1)]
    extra_cols = df.columns[max(2, len(fields) + 1) :]
    sanitized = (
        plain_name(strip_prefix(plain_name(name), resource)) for name in extra_cols
    )
    names = make_unique_names(
        sanitized,
        taken=[*fixed_cols, *_RESERVED_COLUMNS, *(field.csv_name for field in fields)],
    )
    return df.toDF(*fixed_cols, *names) if extra_cols else df
