"""Synthetic test data, brute-force reference implementations of the jobs, and comparison helpers."""

from chartloom.operators.text_tables import FILE_BYTES_SETTING
from chartloom.session import GROUP_ROWS_SETTING

# Simulate large inputs by lowering the per-task row and byte thresholds and disabling automatic broadcast joins.
LOW_THRESHOLD_CONF = {
    GROUP_ROWS_SETTING: "12",
    FILE_BYTES_SETTING: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
