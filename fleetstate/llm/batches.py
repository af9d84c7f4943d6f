"""The size of the batches in which texts go to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Send at most ``TEXTS_PER_BATCH`` rows to Python at once, unless the session asks for fewer.

    Spark's default of 10,000 rows suits numbers. As many long texts would fill an executor's memory,
    once in the JVM and again in each Python worker. The setting stays for the session.
    """
    now = int(spark.conf.get(SETTING))
    if now <= 0 or now > TEXTS_PER_BATCH:
        spark.conf.set(SETTING, str(TEXTS_PER_BATCH))
