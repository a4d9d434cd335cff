"""Read a large CSV file in parallel, even when its quoted fields contain line breaks.

Spark's built-in reader uses a single task per multiline file, so this module reads plain lines instead. A line with an
odd number of quotes opens or closes a quoted field, so counting those lines determines whether a split starts inside
one. Only the lines of multiline records are shuffled for reassembly; all other lines are already complete records.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from chartloom.schema import LINE_NO
from chartloom.sources.storage import materialize

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def read_csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header and records of a CSV file, or of a folder of part files with the same header.

    Records have ``line_no``, which increases in file order with gaps, and their ``raw`` text. Blank lines are skipped.
    Quoting must be well formed: an unbalanced quote merges all lines up to the next one into a single record.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS offset",
            f"monotonically_increasing_id() % {2**_ROW_BITS} AS row_no",
            "value AS text",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
        )
    )
    splits = materialize(
        lines.groupBy("file", "offset").agg(
            F.expr("sum(odd) - IF(offset = 0, min_by(odd, row_no), 0) AS odd_lines"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            F.min_by("text", "row_no").alias("first_line"),
        )
    )
    header = _read_header(splits, path)
    splits = splits.withColumn(
        "odd_total",
        F.sum("odd_lines").over(Window.partitionBy("file").orderBy("offset")),
    )
    splits = with_running_aggregates(
        splits.drop("first_line"),
        [],
        ["file", "offset"],
        {"split_no": running_sum(F.lit(1))},
    )
    splits = materialize(
        splits.withColumn(
            "base", F.expr(f"shiftleft(split_no - 1, {_ROW_BITS}) - first_row")
        )
    )

    numbered = (
        lines.join(splits, ["file", "offset"], "left")
        .where("offset > 0 OR row_no > first_row")
        .withColumn(LINE_NO, F.expr("base + row_no"))
    )
    records = numbered.select(LINE_NO, "text")
    if not splits.where("odd_lines > 0").isEmpty():
        fragment_ids = materialize(
            _find_multiline_line_numbers(numbered.where("odd = 1"), splits)
        )
        fragments = materialize(
            numbered.join(fragment_ids, LINE_NO, "left_semi").select(
                "file", LINE_NO, "text", "odd"
            )
        )
        records = records.join(fragment_ids, LINE_NO, "left_anti").unionByName(
            _merge_multiline_records(fragments)
        )
    raw_expr = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS raw"
    return header, records.selectExpr(LINE_NO, raw_expr).where("raw != ''")


def _read_header(splits: DataFrame, path: str) -> list[str]:
    first_lines = (
        splits.where("offset = 0")
        .select(F.regexp_replace("first_line", r"\A\x{feff}|\r\z", ""))
        .distinct()
    )
    headers = [next(csv.reader([line])) for (line,) in first_lines.take(2)]
    if len(headers) > 1:
        raise InputError(
            f"The parts of {path} have different headers: {headers[0]} and {headers[1]}."
        )
    return headers[0] if headers else []


def _find_multiline_line_numbers(
    odd_quote_lines: DataFrame, splits: DataFrame
) -> DataFrame:
    """Return the ``line_no`` of every line in a multiline record, from the opening quote to the closing quote."""
    starts_in_quotes = "(odd_total - odd_lines) % 2"
    split_window = "OVER (PARTITION BY split_no ORDER BY row_no)"
    opening_spans = odd_quote_lines.selectExpr(
        f"{LINE_NO} AS first",
        f"base + coalesce(lead(row_no) {split_window}, last_row) AS last",
        f"({starts_in_quotes} + row_number() {split_window}) % 2 = 1 AS opens",
    ).where("opens")
    closing_rows = odd_quote_lines.groupBy("split_no").agg(
        F.min("row_no").alias("closing_row")
    )
    continued = splits.where(f"{starts_in_quotes} = 1").join(
        closing_rows, "split_no", "left"
    )
    spans = opening_spans.drop("opens").union(
        continued.selectExpr("base + first_row", "base + nvl(closing_row, last_row)")
    )
    return spans.selectExpr(f"explode(sequence(first, last)) AS {LINE_NO}")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    is_record_start = F.expr("(odd_so_far - odd) % 2 = 0")
    with_record_start = with_running_aggregates(
        lines,
        ["file"],
        [LINE_NO],
        {"odd_so_far": running_sum(F.col("odd"))},
        {"start": running_max(F.when(is_record_start, F.col(LINE_NO)))},
    )
    text_expr = (
        rf"array_join(sort_array(collect_list(({LINE_NO}, text))).text, '\n') AS text"
    )
    return (
        with_record_start.groupBy("file", "start")
        .agg(F.expr(text_expr))
        .selectExpr(f"start AS {LINE_NO}", "text")
    )
