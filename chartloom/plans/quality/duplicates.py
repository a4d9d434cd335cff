"""Deduplicate rows and detect duplicate patient registrations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted
from chartloom.functions.values import canonical_value_sql
from chartloom.operators.graphs import connected_components
from chartloom.operators.merge import cohort
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.plans.inputs import read_patient_list, union_tables
from chartloom.schema import LINE_NO, PATIENT_ID, RESOURCE, Resource
from chartloom.session import run_concurrently
from chartloom.sources.storage import materialize, prepare_output_folder, write_table
from chartloom.sources.tables import read_export, table_path

IDENTITY_DOCUMENT_COLUMNS = ("ssn", "drivers", "passport")
UNKNOWN_SSN = "000-00-0000"


def remove_repeated_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each table deduplicated on all columns except ``line_no``, keeping the first occurrence.

    Rows are compared by SHA-256 digest, so duplicate detection shuffles 40 bytes per row regardless of row width.
    The output can be used as a ``data_dir``. Returns the line numbers of each removed row and its retained original.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    tables = read_export(spark, data_dir)
    digests = materialize(
        union_tables(tables, lambda r: [f"{_row_hash_sql(r)} AS digest"]).drop(
            PATIENT_ID
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min(LINE_NO).alias("kept_line_no"), F.count("*").alias("copies")
    )
    duplicate_digests, hot_keys = run_concurrently(
        spark,
        [
            lambda: materialize(digest_counts.where("copies > 1")),
            lambda: find_hot_keys(digests, ["digest"]),
        ],
    )
    duplicate_rows = lookup_join(digests, duplicate_digests, ["digest"], hot=hot_keys)
    removed_rows = duplicate_rows.where(f"{LINE_NO} > kept_line_no").select(
        RESOURCE, LINE_NO, "kept_line_no"
    )
    removed_rows = write_table(removed_rows, f"{output_path}/removed")

    def write_deduplicated(resource: str) -> None:
        deduplicated = tables[resource].join(
            removed_rows.where(F.col(RESOURCE) == resource), LINE_NO, "left_anti"
        )
        write_table(deduplicated, table_path(output_path, resource))

    run_concurrently(
        spark, [partial(write_deduplicated, resource) for resource in tables]
    )
    return removed_rows


def _row_hash_sql(resource: Resource) -> str:
    fields_sql = ", ".join(
        f"'{i}', {canonical_value_sql(quoted(f.name), f.data_type)}"
        for i, f in enumerate(resource.fields)
    )
    return f"unhex(sha2('{resource.name}' || to_json(named_struct({fields_sql})), 256))"


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that belong to the same person, matching transitively on shared identity documents.

    Each ID is linked to the minimum ID sharing its document. This yields the same connected components as pairwise
    linking with only one edge per ID and document. Returns every ID with its cluster's minimum ID and size.
    """
    patients = read_patient_list(spark, data_dir)
    documents = patients.unpivot(
        PATIENT_ID, list(IDENTITY_DOCUMENT_COLUMNS), "paper", "number"
    )
    documents = documents.where(
        f"number != '' AND NOT (paper = 'ssn' AND number = '{UNKNOWN_SSN}')"
    ).distinct()
    document_counts = documents.groupBy("paper", "number").agg(
        F.min(PATIENT_ID).alias("target"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        documents,
        document_counts.where("holders > 1"),
        ["paper", "number"],
        spread_by=[PATIENT_ID],
    )
    components = connected_components(
        edges.selectExpr(f"{PATIENT_ID} AS source", "target")
    )

    cluster_sizes = components.groupBy("component").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    members_with_size = lookup_join(
        components, cluster_sizes, ["component"], spread_by=["node"]
    )
    clusters = members_with_size.unionByName(
        cluster_sizes.withColumn("node", F.col("component"))
    ).withColumnRenamed("node", PATIENT_ID)
    return (
        cohort(patients)
        .join(clusters, PATIENT_ID, "left")
        .selectExpr(
            PATIENT_ID,
            f"coalesce(component, {PATIENT_ID}) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
