"""Merge each patient's resources into a wide table by row position.

Merged row ``pos`` holds the patient's row at position ``pos`` in every resource, so a record has as many rows as
its longest resource. Values from different resources in the same row are unrelated: filtering across them has no
clinical meaning. Join on the encounter, or use the timeline, to relate events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.functions.names import quoted, string_array_literal, text_literal
from chartloom.operators.columns import union_all
from chartloom.operators.ordered import number_rows
from chartloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    hot_keys_from_counts,
    find_hot_keys,
    repartition_for_join,
    lookup_join,
    get_split_count,
)
from chartloom.schema import LINE_NO, PATIENT_ID, POS, RESOURCE
from chartloom.session import get_task_count


def cohort(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null ``patient_id`` values in ``patients``."""
    return patients.select(PATIENT_ID).dropna().distinct()


def restrict_to_cohort(
    df: DataFrame, patients: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Keep the rows whose ``patient_id`` is in ``patients``. Duplicate IDs in ``patients`` cause no fan-out."""
    return lookup_join(
        df.dropna(subset=PATIENT_ID), cohort(patients), [PATIENT_ID], hot=hot
    )


def apply_per_patient(
    df: DataFrame,
    cohort_df: DataFrame,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    hot: HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``cohort_df``, which has one row per patient, and apply a per-patient ``transform``.

    ``transform`` is called separately for regular and hot-key rows, along with the hot keys in its input.
    Regular rows are pre-partitioned by patient, so the join and all windows and aggregations on ``patient_id``
    share one shuffle. ``partitions`` sets its partition count, which by default is derived from the row count.
    Hot-key rows are passed in unshuffled.
    """
    df = df.dropna(subset=PATIENT_ID)
    hot = find_hot_keys(df, [PATIENT_ID]) if hot is None else hot
    regular_df, hot_df = hot.split(df)
    num_tasks = partitions or get_task_count(df.sparkSession, hot.total)
    if num_tasks > 1:
        regular_df, patients = (
            repartition_for_join(side, [PATIENT_ID], num_tasks)
            for side in (regular_df, cohort_df)
        )
    else:
        regular_df, patients = regular_df.repartition(PATIENT_ID), cohort_df
    result = transform(regular_df.join(patients, PATIENT_ID), NO_HOT_KEYS)
    if not hot:
        return result
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    return result.unionByName(
        transform(
            hot_df.join(F.broadcast(cohort_df.where(hot.matches())), PATIENT_ID),
            hot.alone(),
        )
    )


def filter_by_patient(df: DataFrame, patient_id: str | None) -> DataFrame:
    """Return one patient's rows, using a predicate that is pushed down to the file scan."""
    return df.where(F.col(PATIENT_ID) == F.lit(patient_id))


def merge_records(
    resources: Mapping[str, DataFrame],
    cohort_df: DataFrame | None = None,
    after: DataFrame | None = None,
    hot: HotKeys | None = None,
    partitions: int | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge tables that have ``patient_id`` and ``line_no`` into one row per ``patient_id`` and ``pos``.

    All other columns are passed through, so select only what is needed. If resources share a column name, the
    value comes from the alphabetically first of them in which the patient has rows.

    ``cohort_df`` has one row per patient to keep, and its other columns are repeated on that patient's merged rows;
    it defaults to the cohort of the ``patients`` resource. For an incremental merge, pass the manifest of previously
    merged rows as ``after`` to offset each resource's positions. Regular patients are hash-partitioned into
    ``partitions`` partitions, and hot-key patients are range-partitioned across additional consecutive ones.

    ``arrange`` may sort the merged rows and append columns derived from ``patient_id`` and ``pos``. It runs before
    the structs are flattened, when a missing resource is one null rather than one per column, so sorting uses far
    less memory.
    """
    cohort_df = _default_cohort(resources) if cohort_df is None else cohort_df
    cohort_columns = [column for column in cohort_df.columns if column != PATIENT_ID]
    if after is not None:
        cohort_df = cohort_df.join(
            after.selectExpr(PATIENT_ID, "resource_rows AS _rows_before"),
            PATIENT_ID,
            "left",
        )
    unioned = _union_resources(resources)
    hot = (
        find_hot_keys(unioned.dropna(subset=PATIENT_ID), [PATIENT_ID])
        if hot is None
        else hot
    )

    def zip_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        numbered = number_rows(df, [PATIENT_ID, RESOURCE], [LINE_NO], POS, hot_keys)
        if after is not None:
            numbered = numbered.withColumn(
                POS, F.expr(f"{POS} + coalesce(_rows_before[{RESOURCE}], 0)")
            )
        if hot_keys:
            numbered = numbered.repartitionByRange(
                get_split_count(df, hot_keys.total), PATIENT_ID, POS
            )
        agg_exprs = (
            F.expr(f"any_value({c}, true) AS {c}")
            for c in (*cohort_columns, *_slot_names(resources).values())
        )
        return numbered.groupBy(PATIENT_ID, POS).agg(*agg_exprs)

    return _unpack_slots(
        apply_per_patient(unioned, cohort_df, zip_rows, hot, partitions),
        resources,
        cohort_columns,
        hot,
        arrange,
    )


def build_resource_manifest(
    resources: Mapping[str, DataFrame], cohort_df: DataFrame | None = None
) -> DataFrame:
    """Return each cohort patient's row counts per resource (``resource_rows``) and the merged ``columns`` in use."""
    column_map = F.map_from_arrays(
        string_array_literal(list(resources)),
        F.array(
            *(string_array_literal(_data_columns(df)) for df in resources.values())
        ),
    )
    columns = F.array_distinct(
        F.flatten(
            F.transform(F.map_keys("resource_rows"), lambda name: column_map[name])
        )
    )
    counts = count_resource_rows(resources).join(
        _default_cohort(resources) if cohort_df is None else cohort_df, PATIENT_ID
    )
    return counts.withColumn("columns", columns)


def _union_resources(resources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all resources, packing each row into its resource's struct column (slot).

    This reduces shuffle size: each row has one null per other resource instead of one per other column.
    """
    slots = _slot_names(resources)

    def pack_resource(name: str, df: DataFrame) -> DataFrame:
        # A resource without data columns still contributes rows. Empty structs cannot be stored, so use a placeholder.
        struct_sql = f"struct({', '.join(map(quoted, _data_columns(df))) or 'true'}) AS {slots[name]}"
        return df.selectExpr(
            PATIENT_ID, f"{text_literal(name)} AS {RESOURCE}", LINE_NO, struct_sql
        )

    return union_all(pack_resource(name, df) for name, df in resources.items())


def _unpack_slots(
    zipped: DataFrame,
    resources: Mapping[str, DataFrame],
    cohort_columns: list[str],
    hot: HotKeys,
    arrange: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    sources_by_column: dict[str, dict[str, str]] = {}
    for name, slot in _slot_names(resources).items():
        for column in _data_columns(resources[name]):
            sources_by_column.setdefault(column, {})[name] = f"{slot}.{quoted(column)}"
    if any(len(sources) > 1 for sources in sources_by_column.values()):
        zipped = lookup_join(
            zipped,
            count_resource_rows(resources),
            [PATIENT_ID],
            spread_by=[POS],
            hot=hot,
        )
    columns = (
        f"{_first_present_sql(sources)} AS {quoted(name)}"
        for name, sources in sources_by_column.items()
    )
    arranged = arrange(zipped)
    added_columns = map(quoted, arranged.columns[len(zipped.columns) :])
    return arranged.selectExpr(
        PATIENT_ID, POS, *cohort_columns, *columns, *added_columns
    )


def _first_present_sql(sources: Mapping[str, str]) -> str:
    if len(sources) == 1:
        return next(iter(sources.values()))
    clauses = (
        f"WHEN map_contains_key(resource_rows, {text_literal(r)}) THEN {field}"
        for r, field in sources.items()
    )
    return f"CASE {' '.join(clauses)} END"


def count_resource_rows(resources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``resource_rows``, a map of non-zero row counts by resource, per ``patient_id``, in the cohort or not."""
    keys = union_all(
        df.selectExpr(PATIENT_ID, f"{text_literal(r)} AS {RESOURCE}")
        for r, df in resources.items()
    )
    count_map = F.expr(
        f"map_from_entries(sort_array(collect_list(struct({RESOURCE}, count)))) AS resource_rows"
    )
    return (
        keys.dropna()
        .groupBy(PATIENT_ID, RESOURCE)
        .count()
        .groupBy(PATIENT_ID)
        .agg(count_map)
    )


def patients_and_hot_keys(counts: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the cohort's rows of stored :func:`count_resource_rows` output, and exact hot keys across all patients."""
    total_rows = F.expr(
        "aggregate(map_values(resource_rows), 0L, (total, rows) -> total + rows)"
    )
    hot = hot_keys_from_counts(counts, [PATIENT_ID], total_rows)
    return counts.where("map_contains_key(resource_rows, 'patients')"), hot


def _default_cohort(resources: Mapping[str, DataFrame]) -> DataFrame:
    if "patients" not in resources:
        raise InputError("There is no patients table to say who is in the cohort.")
    return cohort(resources["patients"])


def _slot_names(resources: Mapping[str, DataFrame]) -> dict[str, str]:
    return {name: f"_slot_{index}" for index, name in enumerate(sorted(resources))}


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (PATIENT_ID, LINE_NO)]
