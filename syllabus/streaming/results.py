"""Results of streams that change: every batch adds a folder, the newest row counts.

Nothing that is stored is ever rewritten, so a stop at any point loses nothing.  A batch
that is tried again replaces its own folder, and so changes nothing either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Stores the rows that a batch has made or changed."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def newest(stored: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The stored row of the latest batch for each key, with all other columns or those given."""
    others = columns or [c for c in stored.columns if c not in (*keys, "batch")]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row"))
    return latest.select(*keys, "_row.*")
