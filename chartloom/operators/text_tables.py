"""Parse CSV file contents into rows, allowing a different header in each file.

``files`` is always a DataFrame with one row per file, its text in ``file_text`` and its column names in the
array ``names``. Column names are resolved once per file, and files with any mix of headers are read in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.csv_text import split_fields, split_fields_sql, split_records
from chartloom.functions.names import make_unique_names, quoted, string_array_literal
from chartloom.functions.sql_text import EMPTY, TEXT, type_rank_sql
from chartloom.functions.values import parse_sql
from chartloom.operators.columns import compute_once
from chartloom.operators.skew import HotKeys, lookup_join
from chartloom.schema import POS, Field
from chartloom.session import shuffle_partitions

RECORD_NO = "record_no"
COLUMN_INDEXES = "_places"

# Files above this size are repartitioned across all tasks as soon as they are split into records.
FILE_BYTES_SETTING = "spark.chartloom.maxFileBytesPerTask"
DEFAULT_FILE_BYTES = 4 << 20

_RECORD_COLUMNS = (RECORD_NO, "raw", "ragged")


def split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``files`` into those that fit in one task and those that do not (``None`` if all fit)."""
    max_bytes = int(
        files.sparkSession.conf.get(FILE_BYTES_SETTING, str(DEFAULT_FILE_BYTES))
    )
    is_large = F.octet_length("file_text") > max_bytes
    if not files.where(is_large).count():
        return files, None
    return files.where(~is_large), files.where(is_large)


def explode_records(
    files: DataFrame, keep_columns: Sequence[str], outer: bool = False
) -> DataFrame:
    """Return one row per record with ``keep_columns``, a 1-based ``record_no``, ``raw``, ``fields`` and ``ragged``.

    With ``outer``, a file without records yields one row that is null except for ``keep_columns``. Only the records
    of very large files are shuffled.
    """
    small_files, large_files = split_by_size(files)
    records = _with_fields(
        _explode_raw_records(small_files, keep_columns, outer), keep_columns
    )
    return (
        records
        if large_files is None
        else records.unionByName(
            explode_records_distributed(large_files, keep_columns, outer)
        )
    )


def explode_records_distributed(
    files: DataFrame, keep_columns: Sequence[str], outer: bool = False
) -> DataFrame:
    """Like :func:`explode_records`, but repartition every file's records across all tasks before parsing fields."""
    raw_records = _explode_raw_records(files, keep_columns, outer)
    return _with_fields(
        raw_records.repartition(shuffle_partitions(files.sparkSession), RECORD_NO),
        keep_columns,
    )


def _explode_raw_records(
    files: DataFrame, keep_columns: Sequence[str], outer: bool
) -> DataFrame:
    explode = F.posexplode_outer if outer else F.posexplode
    lines = files.select(
        *keep_columns,
        F.size("names").alias("_width"),
        explode(split_records("file_text")),
    )
    return lines.selectExpr(
        *keep_columns, "_width", f"pos + 1L AS {RECORD_NO}", "col AS raw"
    )


def _with_fields(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    return compute_once(records, "fields", split_fields("raw")).selectExpr(
        *keep_columns, RECORD_NO, "raw", "fields", "size(fields) != _width AS ragged"
    )


@dataclass(frozen=True)
class TableLayout:
    """The schema to read. Each field's ``csv_name`` is resolved against a file's ``names``."""

    fields: tuple[Field, ...]

    @classmethod
    def of_text(cls, columns: Mapping[str, str]) -> TableLayout:
        """Build a layout of string columns from a map of output name to header name."""
        return cls(
            tuple(Field(name, "string", header) for name, header in columns.items())
        )

    @classmethod
    def covering(
        cls,
        declared_fields: Sequence[Field],
        extra_headers: Sequence[str],
        reserved: Iterable[str],
    ) -> TableLayout:
        """Build a layout of the declared fields plus a string column per extra header, numbering names that collide."""
        names = make_unique_names(
            extra_headers,
            taken=(*reserved, *(f.name for f in declared_fields), *_RECORD_COLUMNS),
        )
        return cls(
            (
                *declared_fields,
                *(
                    Field(name, "string", header)
                    for name, header in zip(names, extra_headers)
                ),
            )
        )


def read_records(
    files: DataFrame,
    layout: TableLayout,
    keep_columns: Sequence[str],
    outer: bool = False,
) -> DataFrame:
    """Return one row per record with ``keep_columns``, ``record_no``, ``raw``, ``ragged`` and the typed ``layout`` columns.

    A value is null if the file lacks the column, or the field is empty or cannot be parsed as the column's type.
    """
    indexed_files = with_column_indexes(files, layout)
    records = explode_records(indexed_files, [*keep_columns, COLUMN_INDEXES], outer)
    return select_columns(records, layout, [*keep_columns, RECORD_NO, "raw", "ragged"])


def with_column_indexes(files: DataFrame, layout: TableLayout) -> DataFrame:
    """Add :data:`COLUMN_INDEXES`: the 0-based index of each ``layout`` column in the file, or -1 if it is missing."""
    csv_names = string_array_literal([f.csv_name for f in layout.fields])
    return files.withColumn(
        COLUMN_INDEXES,
        F.transform(
            csv_names, lambda name: F.array_position("names", name).cast("int") - 1
        ),
    )


def select_columns(
    records: DataFrame, layout: TableLayout, keep_columns: Sequence[str]
) -> DataFrame:
    """Extract the ``layout`` columns from ``fields`` by index and cast them to their types."""
    columns = [
        f"{parse_sql(f'get(fields, {COLUMN_INDEXES}[{i}])', f.data_type)} AS {quoted(f.name)}"
        for i, f in enumerate(layout.fields)
    ]
    return records.selectExpr(*keep_columns, *columns)


def infer_type_ranks_distributed(
    files: DataFrame, records: DataFrame, key: str
) -> DataFrame:
    """Return ``key``, ``names`` and ``ranks`` as in :func:`with_type_ranks`, from :func:`explode_records_distributed` output."""
    ranks = (
        records.select(key, F.posexplode("fields").alias("place", "field"))
        .groupBy(key, "place")
        .agg(F.expr(f"max({type_rank_sql('field')}) AS rank"))
        .groupBy(key)
        .agg(F.expr("sort_array(collect_list((place, rank))).rank AS ranks"))
    )
    padded_ranks_sql = f"slice(concat(coalesce(ranks, array()), array_repeat({EMPTY}, size(names))), 1, size(names))"
    return (
        files.select(key, "names")
        .join(ranks, key, "left")
        .withColumn("ranks", F.expr(padded_ranks_sql))
    )


def with_type_ranks(files: DataFrame) -> DataFrame:
    """Add each file's raw ``records`` and ``ranks``, the rank of each column's inferred SQL type."""
    widen_type_sql = f"(seen, field) -> IF(seen = {TEXT} OR field = '', seen, greatest(seen, {type_rank_sql('field')}))"
    ranks_sql = f"""aggregate(records, array_repeat({EMPTY}, size(names)),
        (ranks, record) -> zip_with(ranks, {split_fields_sql("record")}, {widen_type_sql}),
        ranks -> slice(ranks, 1, size(names)))"""
    return compute_once(
        compute_once(files, "records", split_records("file_text")),
        "ranks",
        F.expr(ranks_sql),
    )


def zip_slices(
    headers: DataFrame, records: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Concatenate each key's slices column-wise, ordered by slice name, padding the shorter ones.

    ``headers`` has ``keys``, ``slice`` and ``names``; ``records`` has ``keys``, ``slice``, ``pos`` and
    ``fields``. Columns are deduplicated by name, keeping the leftmost. Returns ``slices`` and the merged ``names`` per
    key, and ``names`` and ``fields`` per key and position. Group size is bounded by the number of slices per key.
    """
    slices = headers.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(slice, names))) AS slices")
    )
    layouts = compute_once(
        slices, "all_names", F.expr("flatten(slices.names)")
    ).selectExpr(
        *keys,
        "array_distinct(all_names) AS names",
        "transform(slices, s -> (s.slice AS slice, size(s.names) AS width)) AS widths",
        "transform(array_distinct(all_names), n -> CAST(array_position(all_names, n) AS INT) - 1) AS kept",
    )
    grouped_records = records.groupBy(*keys, POS).agg(
        F.expr("map_from_entries(collect_list((slice, fields))) AS parts")
    )
    # Every key has a layout, but an inner join would let Spark broadcast the records, whose size it underestimates.
    joined = lookup_join(
        grouped_records, layouts, keys, "left", spread_by=[POS], hot=hot_keys
    )
    padded_fields_sql = """flatten(transform(widths,
        w -> slice(concat(coalesce(parts[w.slice], array()), array_repeat('', w.width)), 1, w.width)))"""
    merged = compute_once(joined, "all_fields", F.expr(padded_fields_sql))
    fields_sql = "transform(kept, i -> all_fields[i]) AS fields"
    return layouts.selectExpr(
        *keys, "widths.slice AS slices", "names"
    ), merged.selectExpr(*keys, POS, "names", fields_sql)
