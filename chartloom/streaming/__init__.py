"""Structured Streaming jobs.

Each job ingests every file that has arrived since its last run with the same ``output_dir``, then stops and returns
its table. Clinical data can arrive hours to years late and must not be dropped, so there are no watermarks. Per-day
and per-patient counters are kept in RocksDB; state that grows with the row count is kept only in partitioned tables,
which a batch appends to without reading the history. Sinks are keyed by batch ID, so replaying a batch is idempotent.
"""

from chartloom.streaming.files import stream_audit_files, stream_split_deliveries
from chartloom.streaming.observations import (
    stream_daily_vitals,
    stream_encounter_results,
    stream_latest_observations,
    stream_monitoring_sessions,
)
from chartloom.streaming.records import stream_ledger_once, stream_record_counts

__all__ = [
    "stream_audit_files",
    "stream_daily_vitals",
    "stream_encounter_results",
    "stream_latest_observations",
    "stream_ledger_once",
    "stream_monitoring_sessions",
    "stream_record_counts",
    "stream_split_deliveries",
]
