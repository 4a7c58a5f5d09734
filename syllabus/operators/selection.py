"""The selected assignment after every action, for parts of a session side by side.

An action sets the selection, leaves it alone, or is a search: that keeps the selection if a
match has its id and moves to the first match otherwise.  Each of these turns the selection
before it into the one after it, and so does any stretch of actions.

Long sessions are cut into chunks.  First every chunk is reduced to what it makes of any
selection it could start from, then these few results are applied one after another, so that
each chunk knows its start, and then all chunks are replayed at the same time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.operators.scan import with_chunks
from syllabus.session import materialize

# Rows of one session that are replayed by one task.
STRETCH_ROWS = 50_000

# Columns that are dropped once the selection is known.
USED = ["_chunk", "start_id", "is_set", "set_id", "search_ids"]

# Lets the functions below run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stretches(pdf: pd.DataFrame) -> np.ndarray:
    """Which rows belong to another session or chunk than the row before."""
    session, chunk = pdf["session_id"].to_numpy(), pdf["_chunk"].to_numpy()
    return np.concatenate([[True], (session[1:] != session[:-1]) | (chunk[1:] != chunk[:-1])])


def _outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each chunk makes of the selection it starts from.

    ``moved`` holds the outcome of the starts that the chunk's first search matches;
    ``other`` is that of all the rest.  Starts that come to share an outcome with the rest
    never part from it again, so they are dropped.
    """
    key, other, moved = None, None, {}

    def row():
        return pd.DataFrame({"session_id": [key[0]], "_chunk": [key[1]], "other": [other],
                             "moved": [[{"start": x, "end": y} for x, y in moved.items()]]})

    for pdf in batches:
        for session, chunk, is_set, value, ids in zip(
                *(pdf[c] for c in ("session_id", "_chunk", "is_set", "set_id", "search_ids"))):
            if key != (session, chunk):
                if key:
                    yield row()
                key, fresh = (session, chunk), True
            if is_set:
                other, moved = value, {}
            elif fresh:
                other, moved = ids[0], {x: x for x in ids}
            else:
                found = set(ids)
                other = other if other in found else ids[0]
                moved = {x: y if y in found else ids[0] for x, y in moved.items()}
            moved, fresh = {x: y for x, y in moved.items() if y != other}, False
    if key:
        yield row()


def _starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The selection each chunk starts from; chunks arrive in order, session by session."""
    session, selected = None, None
    for pdf in batches:
        found = []
        for own, first, acts, other, moved in zip(
                *(pdf[c] for c in ("session_id", "start_id", "acts", "other", "moved"))):
            if own != session:
                session, selected = own, first
            found.append(selected)
            if acts:
                selected = {x["start"]: x["end"] for x in moved}.get(selected, other)
        yield pdf[["session_id", "_chunk"]].assign(start_id=pd.Series(found, dtype=object))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The selection after each row.  Only rows that may change it are looked at one by one."""
    last, selected = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        begins, is_set = _stretches(pdf), pdf["is_set"].to_numpy(bool)
        begins[0] = last != (pdf["session_id"].iloc[0], pdf["_chunk"].iloc[0])
        last = (pdf["session_id"].iloc[-1], pdf["_chunk"].iloc[-1])
        start, value, ids = (pdf[c].to_numpy() for c in ("start_id", "set_id", "search_ids"))
        acts = begins | is_set | pdf["search_ids"].notna().to_numpy()
        acts[0] = True
        found = np.empty(int(acts.sum()), object)
        for n, i in enumerate(np.flatnonzero(acts)):
            if begins[i]:
                selected = start[i]
            if is_set[i]:
                selected = value[i]
            elif ids[i] is not None and selected not in ids[i].tolist():
                selected = ids[i][0]
            found[n] = selected
        yield pdf.drop(columns=USED).assign(
            selected_id=pd.Series(found[np.cumsum(acts) - 1], dtype=object))


def _in_order(rows: DataFrame, *keys: str, by: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys, by)


def replay_selected(rows: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Adds ``selected_id``, the selection after each row.

    ``rows`` has one row per ``session_id`` and ``seq``, with ``start_id`` (the selection
    before the session's first row), ``is_set`` and ``set_id`` (the row selects that id, which
    may be NULL) and ``search_ids`` (the matches of a search, in order; NULL where the row is
    no search or has none).  These four columns are dropped, all others are kept.
    Rows that have their ``_chunk`` already keep to it.
    """
    keys = ["session_id", "_chunk"]
    if "_chunk" not in rows.columns:
        rows = with_chunks(materialize(rows), ["session_id"], "seq", stretch_rows)
    # Only long sessions have chunks that start from anything but the session's own start.
    cut = materialize(rows.filter("_chunk >= 0").select(*keys, "seq", *USED[1:]))
    if not cut.isEmpty():
        outcomes = _in_order(cut.filter("is_set or search_ids is not null"), *keys, by="seq").mapInPandas(
            _outcomes, "session_id bigint, _chunk bigint, other string, "
                       "moved array<struct<start:string,end:string>>")
        chunks = cut.groupBy(*keys).agg(F.first("start_id").alias("start_id")).join(
            outcomes.withColumn("acts", F.lit(True)), keys, "left").fillna(False, ["acts"])
        starts = materialize(_in_order(chunks, "session_id", by="_chunk").mapInPandas(
            _starts, "session_id bigint, _chunk bigint, start_id string"))
        starts = starts.select(*keys, F.struct("start_id").alias("_start"))
        rows = rows.join(starts, keys, "left").withColumn(
            "start_id", F.when(F.col("_start").isNull(), F.col("start_id"))
            .otherwise(F.col("_start.start_id"))).drop("_start")
    kept = [f for f in rows.schema.fields if f.name not in USED]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return _in_order(rows.select(*[f.name for f in kept], *USED), *keys, by="seq").mapInPandas(
        _replay, schema + ", selected_id string")
