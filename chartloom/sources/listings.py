"""Track which files in an exported folder tree belong to the latest run.

A rerun on corrected input may no longer write a file that an earlier run did. The library never deletes a file whose
name came from the data, so such a stale file is soft-deleted: the listing marks it ``withdrawn``, a warning is logged,
and jobs stop reading it. :func:`get_stale_files` lists these files for storage administrators.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.sources.versioned import AppendOnlyTable

log = logging.getLogger(__name__)


def record_written_files(paths: DataFrame, root: str) -> None:
    """Record every ``path`` that a run wrote under ``root``, and mark all other files from earlier runs as stale."""
    listings = _listings_table(paths.sparkSession, root)
    latest_version = listings.latest_version()
    current_files = paths.select("path", F.lit(False).alias("withdrawn"))
    if latest_version is None:
        listings.append(current_files, 0)
        return
    stale = (
        listings.read_version(latest_version)
        .join(paths, "path", "left_anti")
        .withColumn("withdrawn", F.lit(True))
    )
    listings.append(current_files.unionByName(stale), latest_version + 1)
    if stale_count := get_stale_files(paths.sparkSession, root).count():
        log.warning(
            "%d files of earlier runs in %s are withdrawn; see %s.",
            stale_count,
            root,
            listings.folder,
        )


def get_stale_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path``, relative to ``root``, of each file written by an earlier run but not by the latest."""
    listings = _listings_table(spark, root)
    version = listings.latest_version()
    return (
        (listings.read() if version is None else listings.read_version(version))
        .where("withdrawn")
        .select("path")
    )


def exclude_stale_files(files: DataFrame, root: str) -> DataFrame:
    """Drop the rows of ``files`` whose ``path``, relative to ``root``, is marked as stale."""
    stale = get_stale_files(files.sparkSession, root)
    return files if stale.isEmpty() else files.join(stale, "path", "left_anti")


def _listings_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the table of per-run listings, stored next to ``root`` so the tree contains only exported files."""
    parent, name = posixpath.split(root.rstrip("/"))
    return AppendOnlyTable(
        spark,
        posixpath.join(parent, f"{name}_listings"),
        "path string, withdrawn boolean",
    )
