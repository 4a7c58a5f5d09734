"""Which actions have to be replayed when new ones arrive.

What the page shows after a course click does not depend on anything before it.  So new
actions of a session can only change states from the last course click before them up to
the next one after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.operators.replay import is_action
from syllabus.schema import SELECT_COURSE
from syllabus.session import materialize

_ACTION = ["session_id", "seq", "action", "arg"]


def changed_rows(new: DataFrame, stored: DataFrame) -> DataFrame:
    """All actions whose state may change with the ``new`` ones, which are among them.

    ``new`` is read more than once.  New rows that are stored already change nothing.
    Within a session, the rows begin with the session or a course click.
    """
    # Written, so that Spark knows how few earlier actions there are: most sessions are over
    # before the next batch, and all other steps only look at those that go on.
    sessions = new.select("session_id").distinct()
    earlier = materialize(stored.select(*_ACTION).join(sessions, "session_id", "left_semi"))
    fresh = new.select(*_ACTION).join(earlier, ["session_id", "seq"], "left_anti")
    spans = materialize(fresh.join(earlier, "session_id", "left_semi").groupBy("session_id").agg(
        F.min("seq").alias("_first"), F.max("seq").alias("_last")))
    clicks = earlier.filter(is_action(SELECT_COURSE)).join(spans, "session_id").groupBy("session_id").agg(
        F.max(F.when(F.col("seq") < F.col("_first"), F.col("seq"))).alias("_from"),
        F.min(F.when(F.col("seq") > F.col("_last"), F.col("seq"))).alias("_until"))
    around = (earlier.join(spans.select("session_id").join(clicks, "session_id", "left"), "session_id")
              .filter("(_from is null or seq >= _from) and (_until is null or seq < _until)"))
    return fresh.unionByName(around.select(*_ACTION))
