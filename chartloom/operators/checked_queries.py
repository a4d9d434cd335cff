"""User-defined queries on text records, with failures isolated per patient.

In plain SQL, a failed cast or a division by zero aborts the whole job. Here, every step that can fail returns a value
together with its failure condition, so one aggregation evaluates all patients and failures are reported as output
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.names import quoted, string_array_literal, text_literal
from chartloom.functions.values import parse_sql
from chartloom.schema import PATIENT_ID, POS


@dataclass(frozen=True)
class CheckedAggregate:
    """A SQL aggregate expression, the ``columns`` it reads, and its ``failures`` in order of precedence.

    Each failure pairs a status with a SQL aggregate that returns an error message if it applies, and null otherwise.
    """

    sql: str
    columns: tuple[str, ...] = ()
    failures: tuple[tuple[str, str], ...] = ()

    def failing_if(
        self, condition: Callable[[str], str], status: str, message: str
    ) -> CheckedAggregate:
        """Return a copy with a custom failure rule added; ``condition`` maps the aggregate's SQL to a SQL predicate."""
        failure = (
            status,
            f"IF({condition(f'({self.sql})')}, {text_literal(message)}, NULL)",
        )
        return replace(self, failures=(*self.failures, failure))


def numeric_aggregate(function: str, column: str) -> CheckedAggregate:
    """Build a numeric aggregate such as ``sum``. A non-empty, non-numeric value fails with ``bad_value``."""
    column_sql = quoted(column)
    parsed_sql = parse_sql(quoted(column), "double")
    message = f"{text_literal(f'{column} is not a number: ')} || min(IF({parsed_sql} IS NULL, {column_sql}, NULL))"
    return CheckedAggregate(
        f"{function}({parsed_sql})", (column,), (("bad_value", message),)
    )


def count_distinct(column: str) -> CheckedAggregate:
    """Count the distinct non-empty values in a column."""
    return CheckedAggregate(f"count(DISTINCT {quoted(column)})", (column,))


def combine_aggregates(
    template: str, *aggregates: CheckedAggregate
) -> CheckedAggregate:
    """Combine aggregates with a SQL template such as ``"{} - {}"``. The first failing aggregate takes precedence."""
    return CheckedAggregate(
        template.format(*(f"({aggregate.sql})" for aggregate in aggregates)),
        tuple(column for aggregate in aggregates for column in aggregate.columns),
        tuple(failure for aggregate in aggregates for failure in aggregate.failures),
    )


def ratio(dividend: CheckedAggregate, divisor: CheckedAggregate) -> CheckedAggregate:
    """Divide one aggregate by another. Dividing a non-null value by zero fails with ``division_by_zero``."""
    divides_by_zero = f"({dividend.sql}) IS NOT NULL AND ({divisor.sql}) = 0"
    message = f"{' and '.join(divisor.columns) or 'The divisor'} is zero"
    return combine_aggregates("try_divide({}, {})", dividend, divisor).failing_if(
        lambda _: divides_by_zero, "division_by_zero", message
    )


@dataclass(frozen=True)
class CheckedQuery:
    """A named query with a numeric ``result``, evaluated separately on each patient's records.

    ``where`` maps a column to a SQL condition on it, such as ``"= 'numeric'"``. With ``group_by``, there is one row per
    non-null combination of those columns, sorted as strings; otherwise there is always exactly one row.
    """

    name: str
    result: CheckedAggregate
    where: Mapping[str, str] = field(default_factory=dict)
    group_by: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        """The merged columns required to run the query."""
        return list(dict.fromkeys([*self.result.columns, *self.where, *self.group_by]))


def run_checked_query(
    records: DataFrame, manifest: DataFrame, query: CheckedQuery
) -> DataFrame:
    """Run ``query`` for each ``patient_id`` in ``manifest``, whose ``columns`` lists the patient's available columns.

    Returns ``patient_id``, ``query_name``, ``status``, ``rows_returned``, the first row's ``result``, and ``error``.
    """
    conditions = [
        f"{quoted(column)} {predicate}" for column, predicate in query.where.items()
    ]
    group_keys = list(map(quoted, query.group_by))
    failures = (
        f"IF(({message}) IS NULL, NULL, struct({rank} AS rank, {text_literal(status)} AS status, {message} AS error))"
        for rank, (status, message) in enumerate(query.result.failures)
    )
    no_failure = "CAST(NULL AS STRUCT<rank: INT, status: STRING, error: STRING>)"
    group_results = (
        records.where(
            " AND ".join([f"{POS} IS NOT NULL", *(f"({c})" for c in conditions)])
        )
        .dropna(subset=group_keys)
        .groupBy(PATIENT_ID, *group_keys)
        .agg(
            F.expr(f"double({query.result.sql}) AS _result"),
            F.expr(f"coalesce({', '.join([*failures, no_failure])}) AS _failure"),
        )
    )
    patient_results = group_results.groupBy(PATIENT_ID).agg(
        F.count("*").alias("groups"),
        F.expr(f"min_by(_result, struct({', '.join([*group_keys, '0'])})) AS result"),
        F.min("_failure").alias("failure"),
    )
    # An ungrouped SQL aggregate returns a row even for a patient with no records, e.g. a count of 0.
    empty_result = (
        None
        if group_keys
        else records.limit(0)
        .selectExpr(f"double({query.result.sql})", "count(*)")
        .first()[0]
    )
    result = F.when(F.col("groups").isNull(), F.lit(empty_result)).otherwise(
        F.col("result")
    )
    row_count = F.coalesce("groups", F.lit(0 if group_keys else 1))
    return _build_outcomes(
        manifest.join(patient_results, PATIENT_ID, "left"),
        query,
        F.col("failure"),
        row_count,
        result,
    )


def build_failed_outcomes(
    manifest: DataFrame, query: CheckedQuery, error: str
) -> DataFrame:
    """Build the per-patient outcomes for a query that could not run at all."""
    failure = F.struct(
        F.lit("query_failed").alias("status"), F.lit(error).alias("error")
    )
    return _build_outcomes(manifest, query, failure, F.lit(None), F.lit(None))


def _build_outcomes(
    patients: DataFrame,
    query: CheckedQuery,
    failure: Column,
    row_count: Column,
    result: Column,
) -> DataFrame:
    missing_column = F.get(
        F.array_except(string_array_literal(query.required), "columns"), 0
    )
    status = F.when(missing_column.isNotNull(), "missing_column").otherwise(
        F.coalesce(failure["status"], F.lit("ok"))
    )
    return patients.select(
        PATIENT_ID,
        F.lit(query.name).alias("query_name"),
        status.alias("status"),
        F.when(status == "ok", row_count).cast("bigint").alias("rows_returned"),
        F.when(status == "ok", result).cast("double").alias("result"),
        F.coalesce(
            F.concat(F.lit("missing: "), missing_column), failure["error"]
        ).alias("error"),
    )
