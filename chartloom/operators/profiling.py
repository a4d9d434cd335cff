"""Column profiling: type inference and completeness metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.names import quoted, text_literal
from chartloom.functions.sql_text import type_name, type_rank_sql
from chartloom.functions.values import (
    blank_to_null_sql,
    canonical_value_sql,
    format_sql,
)
from chartloom.operators.columns import union_all
from chartloom.schema import RESOURCE


def profile_types(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Infer each column's narrowest type (``INTEGER``, ``REAL`` or ``TEXT``) within each ``group_by`` group.

    Returns the ``group_by`` columns, ``column_name`` and ``sql_type``. Columns with no values default to ``TEXT``.
    """
    rank_entries = (
        f"{text_literal(name)}, max({type_rank_sql(f'({format_sql(quoted(name), data_type)})')})"
        for name, data_type in df.dtypes
        if name not in group_by
    )
    max_ranks = df.groupBy(*group_by).agg(
        F.expr(f"map({', '.join(rank_entries)}) AS ranks")
    )
    column_ranks = max_ranks.select(
        *group_by, F.explode("ranks").alias("column_name", "rank")
    )
    return column_ranks.select(
        *group_by, "column_name", type_name(F.col("rank")).alias("sql_type")
    )


def profile_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, missing-value and distinct-value counts for every column in ``tables``.

    Counts are partially aggregated by value before the shuffle, so a column dominated by one value is very cheap.
    """
    columns = [(table, column) for table, df in tables.items() for column in df.columns]

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        values = (
            f"CAST({canonical_value_sql(blank_to_null_sql(quoted(c), t), t)} AS STRING)"
            for c, t in df.dtypes
        )
        offset = columns.index((table, df.columns[0]))
        exploded = df.selectExpr(f"posexplode(array({', '.join(values)}))")
        return exploded.selectExpr(
            f"pos + {offset} AS column_no", "col AS value", "1L AS cells"
        )

    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.range(len(columns), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS column_no", "0L AS cells"
    )
    unpivoted = union_all(
        [*(unpivot_table(table, df) for table, df in tables.items()), zero_counts]
    )
    value_counts = unpivoted.groupBy("column_no", "value").agg(
        F.sum("cells").alias("cells")
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.expr("sum(cells) AS row_count"),
        F.expr("sum(IF(value IS NULL, cells, 0)) AS missing_values"),
        F.expr("count(value) AS distinct_values"),
    )
    table_names, column_names = (
        ", ".join(map(text_literal, names)) for names in zip(*columns)
    )
    return column_stats.selectExpr(
        f"array({table_names})[column_no] AS {RESOURCE}",
        f"array({column_names})[column_no] AS column_name",
        "row_count",
        "missing_values",
        "distinct_values",
    )
