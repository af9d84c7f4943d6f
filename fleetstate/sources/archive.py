"""Audit history kept in tables that are divided by day.

A day's files are sorted by key and then time, so a read for some days opens only their folders, and
one for a worker or topology skips most of what lies there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def add_to_archive(rows: DataFrame, folder: str, key: str) -> None:
    """Append the rows that the archive lacks, told by ``source`` and ``id`` within their day.

    A run that is repeated, or that failed half-way and starts again, adds no row twice. Rows are dealt
    by ranges of day, key and id, so neither a busy day nor a busy key lands in one task.
    """
    rows = rows.withColumn("day", F.to_date("ts"))
    try:
        held = rows.sparkSession.read.parquet(folder)
        rows = rows.join(held.select("day", "source", "id"), ["day", "source", "id"], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    order = ["day", key, "id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("append").partitionBy("day").parquet(folder)
