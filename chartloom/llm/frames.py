"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.skew import lookup_join
from chartloom.sources.storage import materialize

BROADCAST_ROWS_SETTING = "spark.chartloom.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings, so all operators read the same text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key from the id and text hash. It handles null or duplicate ids and is stable across task retries."""
    return F.struct(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")
    )


def to_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``key`` and ``row``, a struct of the input columns that avoids name collisions with temporary columns."""
    return docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, a narrow table with one row per ``key`` that is materialized and counted first.

    The lookup table is broadcast if it is within ``spark.chartloom.maxBroadcastRows``, to avoid shuffling ``df``.
    Larger tables fall back to :func:`salted_join`.
    """
    materialized_df = materialize(lookup_df)
    if materialized_df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return df.join(F.broadcast(materialized_df), key, how)
    return salted_join(df, materialized_df, key, how, spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``, salting hot keys to avoid skew.

    The salt is derived from the ``spread_by`` columns and the source partition id. This distributes even exact
    duplicate rows, and a retried task still sends each row to the same partition.
    """
    return lookup_join(df, lookup_df, [key], how, [*spread_by, F.spark_partition_id()])
