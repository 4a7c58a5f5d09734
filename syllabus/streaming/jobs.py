"""Structured Streaming jobs over arriving action rows and linked files.

Every job keeps its progress in a checkpoint folder, so stopping it and
starting it again with the same checkpoint continues where it stopped: the
sources replay only uncommitted files, and each sink is exactly-once (the file
sink commits through its metadata log; results that change gain a folder per batch,
which a retried batch replaces).

Rows may arrive days late and copies at any time, so deduplication remembers every
``(session_id, seq)`` and drops nothing else.  Its state grows with the number of
actions; use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
for long streams, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syllabus.schema import FILE_BLOBS_DDL, INTERACTIONS_DDL, KNOWN_ACTIONS, SEARCH
from syllabus.functions.text import trim_term
from syllabus.operators.replay import REPLAY_COLUMNS, replay_selection
from syllabus.session import materialize
from syllabus.sources.contents import decode_text
from syllabus.streaming.changes import changed_rows
from syllabus.streaming.results import newest, write_batch
from syllabus.streaming.session_log import changed_stretches


def read_action_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream action rows from Parquet files landing in ``source``."""
    reader = spark.readStream.schema(INTERACTIONS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_blob_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream linked-file rows (``path, content, ...``) from Parquet files."""
    reader = spark.readStream.schema(FILE_BLOBS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Drop repeated ``(session_id, seq)`` deliveries, however late they arrive."""
    return stream.dropDuplicates(["session_id", "seq"])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def clean_interactions_stream(stream: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Write each session action once to a Parquet table, with ``known``."""
    cleaned = dedupe_stream(stream).select(
        "session_id", "seq", "action", "arg", "event_time", "received_at",
        F.col("action").isin(KNOWN_ACTIONS).alias("known"))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def search_term_counts_stream(stream: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Count searches per trimmed term, each action once.

    The aggregation state holds one running count per term; in update mode a
    micro-batch emits only the terms whose count changed, and ``output`` gains those
    rows.  Read the counts with ``newest(spark.read.parquet(output), ["term"])``.
    """
    searches = (dedupe_stream(stream)
                .filter((F.col("action") == F.lit(SEARCH)) & F.col("arg").isNotNull())
                .select(trim_term(F.col("arg")).alias("term")))
    counts = searches.groupBy("term").agg(F.count(F.lit(1)).alias("n_actions"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def contents_stream(stream: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Decode linked files as they arrive into the contents table."""
    decoded = stream.select("path", decode_text(F.col("content")).alias("text"))
    writer = (decoded.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def replay_stream(catalog: DataFrame, stream: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True, interval: str | None = None,
                  keyed_state: bool = False) -> StreamingQuery:
    """Replay sessions as their actions arrive, in any order and any number of times.

    A batch replays the stretches between course clicks that have new actions, and ``output``
    gains their states.  Read the table with :func:`replayed`, and each session's current
    state with :func:`session_states`.

    ``output`` holds the actions too, and a batch finds earlier ones of its sessions there.
    That looks at the session of every stored row, which is fast for large batches.  With
    ``keyed_state``, Spark's state keeps the actions instead: a batch then costs more for each
    of its sessions, but nothing for all others, which suits small and frequent batches.
    A stream keeps to the way it was started with.
    """
    def replay(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if keyed_state:
            # Written once: the replay reads its input several times, the state moves on once.
            rows = materialize(batch)
        elif batch_id:
            stored = batch.sparkSession.read.parquet(output).filter(F.col("batch") < batch_id)
            rows = materialize(changed_rows(batch, stored))
        write_batch(replay_selection(catalog, rows, keep_actions=True), output, batch_id)

    actions = stream.select("session_id", "seq", "action", "arg")
    writer = ((changed_stretches(actions) if keyed_state else actions).writeStream.outputMode("update")
              .foreachBatch(replay).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def replayed(spark: SparkSession, output: str) -> DataFrame:
    """The state after every action that a replay stream has seen."""
    stored = spark.read.parquet(output)
    # Only sessions that several batches replayed can have more than one state for an action.
    again = materialize(stored.groupBy("session_id").agg(F.min("batch").alias("_low"), F.max("batch").alias("_high"))
                        .filter("_low < _high").select("session_id"))
    once = stored.join(again, "session_id", "left_anti").select(*REPLAY_COLUMNS)
    latest = newest(stored.join(again, "session_id", "left_semi"), ["session_id", "seq"], REPLAY_COLUMNS[2:])
    return once.unionByName(latest.select(*REPLAY_COLUMNS))


def session_states(spark: SparkSession, output: str) -> DataFrame:
    """One row per session: its last action and the state after it."""
    last = spark.read.parquet(output).groupBy("session_id").agg(F.max_by(
        F.struct(F.col("seq").alias("last_seq"), *REPLAY_COLUMNS[2:]), F.struct("seq", "batch")).alias("_row"))
    return last.select("session_id", "_row.*")
