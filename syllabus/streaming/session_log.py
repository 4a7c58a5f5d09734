"""Per-session action logs in Spark's keyed streaming state.

What the page shows after a course click does not depend on anything before it.  So
each session's actions are kept in stretches that begin with a course click (the first
one with the session), and a new action, however late, can only change states of its
own stretch.  Every batch passes on the stretches it touches, ready to be replayed.
Reading and writing a stretch costs more than replaying a few more actions, so a stretch
goes on over course clicks until it has some length; most sessions are a single one.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from syllabus.schema import SELECT_COURSE

CHANGED_DDL = "session_id bigint, seq bigint, action string, arg string"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Actions after which the next course click begins a new stretch.
STRETCH_ACTIONS = 200

# Begins the stretch before a session's first course click.
_OPENING = -(2 ** 63)

# Lets the processor run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SessionLog(StatefulProcessor):
    """Stores new actions and yields all actions of the stretches they fall into."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.firsts = handle.getValueState("firsts", "firsts array<bigint>")
        self.stretches = handle.getMapState(
            "stretches", "first bigint",
            "seqs array<bigint>, actions array<string>, args array<string>")

    def handleInputRows(self, key, rows, timer_values) -> Iterator[Row]:
        new = {r.seq: (r.action, r.arg) for r in rows}
        begun = self.firsts.exists()
        firsts = list(self.firsts.get()[0]) if begun else [_OPENING]
        by_stretch: dict[int, list[int]] = {}
        for seq in new:
            by_stretch.setdefault(firsts[bisect_right(firsts, seq) - 1], []).append(seq)
        added = []
        for first, seqs in by_stretch.items():
            known = {}
            if begun and self.stretches.containsKey((first,)):
                known = {s: (a, b) for s, a, b in zip(*self.stretches.getValue((first,)))}
            if all(s in known for s in seqs):  # delivered again
                continue
            known = {s: new[s] for s in seqs} | known
            parts = {first: []}
            for seq in sorted(known):
                action, arg = known[seq]
                if (action == SELECT_COURSE and arg is not None and seq != first
                        and len(parts[first]) >= STRETCH_ACTIONS):
                    first = seq
                    parts[first] = []
                    added.append(first)
                parts[first].append((seq, action, arg))
                yield Row(session_id=key[0], seq=seq, action=action, arg=arg)
            for first, part in parts.items():
                self.stretches.updateValue((first,), tuple(map(list, zip(*part))) or ([], [], []))
        if added or not begun:
            self.firsts.update((sorted(firsts + added),))

    def close(self) -> None:
        pass


def changed_stretches(actions: DataFrame) -> DataFrame:
    """Per batch of a stream of actions: every stretch with new ones, as plain actions.

    Within a session the rows passed on begin with the session or a course click, and so
    does each later stretch among them.  State is kept in RocksDB, which this kind of
    state needs; a restart uses what its checkpoint was made with.
    """
    actions.sparkSession.conf.set(_PROVIDER, _ROCKSDB)
    return (actions.select("session_id", "seq", "action", "arg").groupBy("session_id")
            .transformWithState(SessionLog(), CHANGED_DDL, "Update", "None"))
