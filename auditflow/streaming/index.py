"""The search index keyed on row_id, kept as Parquet with a log of commits.

Spark has no MERGE for plain Parquet, so an upsert adds a folder of entries, and the index counts it from the moment
that its commit is written. A write that was stopped leaves a folder without a commit, which nobody reads.

Of several entries with one row_id, the one of the latest ``run`` counts, and within a run the latest record by
broker time, partition and offset. Consumed records and replays take turns: records before the first replay have run
0, the replay 1, records after it 2, and so on. Commits say which offsets the consumer had reached, so a record keeps
its run however often it is read, and reading the topic again doesn't undo a replay.

:func:`compact_index` writes the current entries to a new location, with what later readers and writers need to go
on from there. Reading passes over these compacted entries once, without a shuffle, and looks up only newer ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditflow.functions.once import spread
from auditflow.operators import dedupe
from auditflow.operators.documents import topic_documents
from auditflow.operators.normalize import serialize
from auditflow.plans import pipeline
from auditflow.schemas import POSITION
from auditflow.streaming.common import append_batch, path_exists, start

ENTRY = "row_id string, doc string, topic_partition int, topic_offset bigint, broker_ts timestamp, run int"
ENTRY_COLUMNS = ["row_id", "doc", *POSITION, "broker_ts", "run"]
RESOLVE_ORDER = ["run", "broker_ts", *POSITION]

#: ``kind`` is 'consumed', 'replayed' or 'compacted'; ``reached`` holds offsets by topic partition: the last ones of a
#: consumed batch, or those that the consumer had reached when a replay began.
COMMIT = "kind string, folder string, reached map<int, bigint>, run int"


def is_replay(run: Column) -> Column:
    """Whether a run number belongs to a replay."""
    return run % 2 == 1


def commits(spark: SparkSession, index_path: str) -> list[Row]:
    """What was committed to the index since it was started or compacted: one small row for each batch or replay."""
    path = f"{index_path}/commits"
    return spark.read.schema(COMMIT).parquet(path).collect() if path_exists(spark, path) else []


def _commit(spark: SparkSession, index_path: str, rows: list[tuple]) -> None:
    # One file, which appears as a whole or not at all.
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("append").parquet(f"{index_path}/commits")


def _write(entries: DataFrame, index_path: str, more: tuple[str, ...] = ()) -> str:
    """Write entries to a folder of their own; they count once that is committed."""
    folder = f"entries/{uuid.uuid4().hex}"
    entries.select(*ENTRY_COLUMNS, *more).write.parquet(f"{index_path}/{folder}")
    return folder


def _reached(log: list[Row]) -> dict[int, int]:
    """The last offset of each topic partition that the consumer has committed."""
    out: dict[int, int] = {}
    for row in log:
        if row.kind != "replayed":
            for partition, offset in (row.reached or {}).items():
                out[partition] = max(offset, out.get(partition, offset))
    return out


def _run_of_records(log: list[Row]) -> Column:
    """The run of a consumed record: two for each replay that it came after."""
    replays = {row.run: row.reached for row in log if row.kind == "replayed"}
    ends = F.from_json(F.lit(json.dumps(list(replays.values()))), "array<map<string, bigint>>")
    partition = F.col("topic_partition").cast("string")
    after = F.filter(ends, lambda end: F.coalesce(F.try_element_at(end, partition), F.lit(-1)) < F.col("topic_offset"))
    return 2 * F.size(after)


def read_documents(records: DataFrame) -> DataFrame:
    """Documents of topic records with their ``row_id``, or with the ``reason`` why they have none."""
    docs = topic_documents(records)
    reason = F.when(F.col("_doc").isNull(), F.lit("not_object")).when(F.col("row_id").isNull(), F.lit("no_row_id"))
    return docs.select("row_id", "doc", *POSITION, "broker_ts", reason.alias("reason"))


def sync_index(doc_stream: DataFrame, index_path: str, quarantine_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Consume the document topic into the index, from the earliest offset, with a checkpoint.

    Documents without a non-empty string row_id are quarantined. Records that come after a replay replace its entries,
    whatever their times. After :func:`compact_index`, go on with the same checkpoint and the new location."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = read_documents(spread(batch)).withColumn("run", _run_of_records(commits(spark, index_path)))
        # Parsed once and written with the rejected ones, which have no row_id. Files are read in splits of bounded size.
        folder = _write(docs, index_path, ("reason",))
        written = spark.read.schema(f"{ENTRY}, reason string").parquet(f"{index_path}/{folder}")
        append_batch(written.filter("reason is not null").drop("row_id", "run"), batch_id, quarantine_path)
        last = {r.topic_partition: r.last for r in written.groupBy("topic_partition").agg(F.max("topic_offset").alias("last")).collect()}
        _commit(spark, index_path, [("consumed", folder, last, None)])

    return start(doc_stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def resolve_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index as a search engine would serve it: one entry per row_id."""
    log = commits(spark, index_path)

    def entries(compacted: bool) -> DataFrame | None:
        folders = [f"{index_path}/{row.folder}" for row in log if row.folder and (row.kind == "compacted") == compacted]
        return spark.read.schema(ENTRY).parquet(*folders).filter("row_id is not null") if folders else None

    old, new = entries(True), entries(False)
    if new is None:
        return spark.createDataFrame([], ENTRY) if old is None else old
    new = dedupe.latest_per_key(new, ["row_id"], RESOLVE_ORDER)
    if old is None:
        return new
    # Records that are read again can be older than what was compacted. Documents aren't read for this.
    known = old.select("row_id", F.struct(*RESOLVE_ORDER).alias("_known")).join(new.select("row_id"), "row_id", "left_semi")
    newer = (new.join(known, "row_id", "left").filter(F.col("_known").isNull() | (F.struct(*RESOLVE_ORDER) > F.col("_known")))
             .select(*ENTRY_COLUMNS))
    return old.join(newer.select("row_id"), "row_id", "left_anti").select(*ENTRY_COLUMNS).unionByName(newer)


def compact_index(spark: SparkSession, index_path: str, out_path: str) -> None:
    """Write the index to the new location ``out_path`` with one entry per row_id; the old location stays as it is.

    The consumer must be stopped, and goes on with ``out_path``. Stopped halfway, the new location holds no index yet,
    and compaction can be started again."""
    log = commits(spark, index_path)
    if any(row.kind == "compacted" for row in commits(spark, out_path)):
        raise ValueError(f"{out_path} already holds an index")
    folder = _write(resolve_index(spark, index_path), out_path)
    replays = [("replayed", None, row.reached, row.run) for row in log if row.kind == "replayed"]
    _commit(spark, out_path, [("compacted", folder, _reached(log), None), *replays])


def replay_entries(raw: DataFrame, as_of: Column, hours: int, run: int) -> DataFrame:
    """Index entries re-derived by the current rules from the raw records retained at ``as_of``:
    audit events, ECS rows, latest delivery per row_id, documents."""
    kept = raw.filter(F.col("broker_ts") >= as_of - F.make_interval(hours=F.lit(hours)))
    return pipeline.deduplicated(kept).select("row_id", serialize().alias("doc"), *POSITION, "broker_ts", F.lit(run).alias("run"))


def replay(spark: SparkSession, raw: DataFrame, index_path: str, as_of: Column, hours: int) -> int:
    """Re-run all retained raw records into the index, replacing the entries of every row_id that they give.

    The consumer must be stopped first, and goes on from its checkpoint afterwards. The replay counts as a whole once
    all is written: stopped halfway it changes nothing, and can be started again. Returns its run number."""
    log = commits(spark, index_path)
    run = max((row.run for row in log if row.kind == "replayed"), default=-1) + 2
    folder = _write(replay_entries(raw, as_of, hours, run), index_path)
    _commit(spark, index_path, [("replayed", folder, _reached(log), run)])
    return run
