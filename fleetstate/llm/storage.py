"""Intermediate tables in the shared folder.

An eager ``checkpoint()`` computes its rows twice, once to count and once to write. Where rows are
dear (parsed, hashed or tokenized texts), they are written once as Parquet instead and read back.
The tables lie under the shared folder named by ``spark.checkpoint.dir`` and can be deleted once
the results that read them have been stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetstate.session import new_run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, read from a new table: later steps don't compute them again."""
    folder = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
