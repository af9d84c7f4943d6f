"""Registries kept current from their command streams.

Commands arrive in receipt order: replays are dropped by ``seq`` (streaming ``dropDuplicates``)
and late commands, whose ``seq`` is below one already applied to their key, still take their
place in ``seq`` order. Each batch:

* appends its valid commands to the stored command log;
* for keys whose new commands all follow what was applied, continues from the current registry
  with just the new commands;
* for keys with a late command, replays the key from its newest stored change that no
  command received since precedes (or from the starting snapshot), over the stored log after it;
* writes the new registry (with, per key, the last applied ``seq``, kept also for deleted keys);
* writes the history (and, for topologies, the stop messages) of every command it applied.

A late command can change what later commands of its key did. Their history is therefore written
again under the new batch, also where a command no longer has any (``holds`` is false);
:func:`stream_outputs` reads the newest version of each command's row.

After every batch the registry equals the batch job over the commands received so far.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstate.operators.topologies import TopologyFold
from fleetstate.operators.workers import WorkerFold
from fleetstate.sources.ingest import topology_command_failure, worker_command_failure
from fleetstate.sources.schemas import (
    TOPOLOGY_COMMANDS, TOPOLOGY_STATE, WORKER_COMMANDS, WORKER_STATE,
)
from fleetstate.streaming.common import BatchStore, read_stream, run_until_done


class _Spec:
    def __init__(self, key, fold_cls, commands, state, failure, outputs):
        self.key, self.fold_cls, self.commands, self.state = key, fold_cls, commands, state
        self.failure, self.outputs = failure, outputs


WORKERS = _Spec("name", WorkerFold, WORKER_COMMANDS, WORKER_STATE, worker_command_failure, ("history",))
TOPOLOGIES = _Spec("uuid", TopologyFold, TOPOLOGY_COMMANDS, TOPOLOGY_STATE, topology_command_failure,
                   ("history", "messages"))


def _registry_schema(spec: _Spec):
    return T.StructType([*spec.state.fields, T.StructField("exists", T.BooleanType()),
                         T.StructField("last_seq", T.LongType())])


def _run(spark: SparkSession, spec: _Spec, snapshot: DataFrame, source: str, out: str,
         max_files_per_trigger: int | None) -> DataFrame:
    store = BatchStore(spark, out)
    key = spec.key
    reg_schema = _registry_schema(spec)
    changes = T.StructType([*reg_schema.fields, T.StructField("first_seq", T.LongType())])
    cols = spec.state.fieldNames()
    start = snapshot.select(*cols)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = (batch.withColumn("_r", spec.failure(batch)).filter(F.col("_r").isNull())
               .drop("_r"))
        store.write("log", batch_id, new)
        new = store.read_batch("log", batch_id, spec.commands)
        if batch_id > 0:
            prev = store.read_batch("registry", batch_id - 1, reg_schema)
        else:
            prev = start.withColumns({"exists": F.lit(True), "last_seq": F.lit(None).cast("long")})
        touched = (new.groupBy(key).agg(F.min("seq").alias("first_seq"), F.max("seq").alias("_last"))
                   .join(prev.select(key, "last_seq"), on=key, how="left")
                   .persist(StorageLevel.MEMORY_AND_DISK))
        late_keys = touched.filter(F.col("first_seq") < F.col("last_seq")).select(key)

        # Keys in order continue from the current registry with the new commands; keys with a
        # late command are replayed from a safe earlier state.
        states = prev.filter("exists").select(*cols).join(touched.select(key), key, "left_semi")
        commands = new
        if not late_keys.isEmpty():
            late_start, replay = _replay_inputs(store, spec, start, late_keys, batch_id, changes)
            states = states.join(late_keys, key, "left_anti").unionByName(late_start)
            commands = new.join(late_keys, key, "left_anti").unionByName(replay)
        fold = spec.fold_cls(states, commands)
        fold.applied = fold.applied.persist(StorageLevel.MEMORY_AND_DISK)
        for name in spec.outputs:
            store.write(name, batch_id, getattr(fold, name)(versions=True))

        after = (touched.select(key, "first_seq", F.greatest("_last", "last_seq").alias("last_seq"))
                 .join(fold.state().withColumn("exists", F.lit(True)), on=key, how="left")
                 .withColumn("exists", F.coalesce("exists", F.lit(False))))
        store.write("changes", batch_id, after.select(*changes.fieldNames()))
        after = store.read_batch("changes", batch_id, changes).drop("first_seq")
        kept = prev.join(touched.select(key), on=key, how="left_anti")
        store.write("registry", batch_id, kept.unionByName(after))
        fold.applied.unpersist()
        touched.unpersist()
        store.mark_done(batch_id)

    stream = read_stream(spark, source, spec.commands, max_files_per_trigger)
    run_until_done(stream.dropDuplicates(["seq"]), handle, f"{out}/_checkpoint")
    last = store.last_batch()
    if last is None:
        return start
    return (spark.read.schema(reg_schema).parquet(store.path("registry", last))
            .filter("exists").select(*cols))


def _replay_inputs(store: BatchStore, spec: _Spec, start: DataFrame, late_keys: DataFrame,
                   batch_id: int, changes_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Start states and commands to replay for keys that received a late command.

    A key's stored change after batch b is a safe start when every command of the key received
    in a later batch (this one included) has a greater seq than the change's last applied seq.
    The newest safe change is used; without one, the key starts from the snapshot. Only the
    key's commands after the start are replayed, so the work is bounded by how late commands
    are, not by how long the key's log is.
    """
    key = spec.key
    changes = (store.read_all("changes", _with_batch(changes_schema)).filter(F.col("batch") < batch_id)
               .join(late_keys, on=key, how="left_semi"))
    now = (store.read_batch("log", batch_id, spec.commands).join(late_keys, key, "left_semi")
           .groupBy(key).agg(F.min("seq").alias("_now")))
    # A change exists for every batch that touched its key, with the smallest seq received then.
    later = Window.partitionBy(key).orderBy(F.col("batch").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    safe = (changes.withColumn("_later", F.min("first_seq").over(later)).join(now, on=key)
            .filter(F.col("last_seq") < F.least("_later", "_now")))
    cols = spec.state.fieldNames()
    best = (safe.groupBy(key)
            .agg(F.max_by(F.struct("exists", "last_seq", *[c for c in cols if c != key]),
                          F.col("batch")).alias("_b"))
            .select(key, "_b.*"))
    from_changes = best.filter("exists").select(*cols)
    from_snapshot = (start.join(late_keys, on=key, how="left_semi")
                     .join(best.select(key), on=key, how="left_anti"))
    starts = from_changes.unionByName(from_snapshot)
    after = late_keys.join(best.select(key, "last_seq"), on=key, how="left")
    log = store.read_all("log", _with_batch(spec.commands)).filter(F.col("batch") <= batch_id)
    replay = (log.join(after, on=key)
              .filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
              .select(*spec.commands.fieldNames()))
    return starts, replay


def _with_batch(schema):
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def worker_registry_stream(spark: SparkSession, snapshot: DataFrame, source: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the worker registry current; returns the registry after the last batch."""
    return _run(spark, WORKERS, snapshot, source, out, max_files_per_trigger)


def topology_registry_stream(spark: SparkSession, snapshot: DataFrame, source: str, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the topology registry current; returns the registry after the last batch."""
    return _run(spark, TOPOLOGIES, snapshot, source, out, max_files_per_trigger)


def stream_outputs(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    """Output ``name`` (history or messages) of a registry stream: one row per command, as its
    newest version says."""
    versions = T.StructType([*schema.fields, T.StructField("holds", T.BooleanType()),
                             T.StructField("batch", T.LongType())])
    rows = BatchStore(spark, out).read_all(name, versions)
    newest = F.max_by(F.struct("holds", *[f for f in schema.fieldNames() if f != "id"]), "batch")
    return (rows.groupBy("id").agg(newest.alias("r")).select("id", "r.*").filter("holds")
            .select(*schema.fieldNames()))
