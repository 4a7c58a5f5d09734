"""The browsing action log: reading and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.schema import INTERACTIONS_DDL, KNOWN_ACTIONS


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered action rows."""
    return spark.read.schema(INTERACTIONS_DDL).parquet(path)


def dedupe_actions(interactions: DataFrame) -> DataFrame:
    """One row per ``(session_id, seq)``.

    Rows sharing that key are delivered copies, so any one of them stands for
    the action.  The shuffle is keyed by the pair, which is not skewed even when
    one session holds many rows, and partial aggregation drops copies before it.
    """
    return interactions.dropDuplicates(["session_id", "seq"])


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Deduplicated log with ``known``: the page reacts to the action."""
    return dedupe_actions(interactions).select(
        "session_id", "seq", "action", "arg", "event_time", "received_at",
        F.col("action").isin(KNOWN_ACTIONS).alias("known"))
