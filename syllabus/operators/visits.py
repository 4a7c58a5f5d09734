"""What browsing sessions looked at, for how long, and which searches led to a click.

Both questions ask for the next row of some kind in a session.  Leaving out all rows
that don't matter first makes that the very next row, which the chunked scans of
:mod:`syllabus.operators.scan` find however many rows a session has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.operators.ranks import exact_medians
from syllabus.operators.replay import is_action, picked_position
from syllabus.operators.scan import CHUNK_ROWS, next_value, previous_value
from syllabus.operators.sessions import shown_positions
from syllabus.schema import COPY_COMMAND, SEARCH, SELECT_COURSE
from syllabus.session import materialize

_ASSIGNMENT = ["course_pos", "assignment_pos"]


def assignment_visits(catalog: DataFrame, replay: DataFrame, actions: DataFrame,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per visit: a session's longest run of actions that show one assignment.

    Columns: session, assignment, the ``seq`` it starts at and ``micros``, its
    length up to the session's next action.  The length is NULL when there is no
    next action, a time is missing or the clock went back.  Runs start where the
    shown assignment differs from the row before, and the action after a run
    starts the next run, so only starts are compared for the length.
    """
    shown = replay.join(shown_positions(catalog, replay), ["course_pos", "term", "visible_id"], "left")
    rows = shown.join(actions.select("session_id", "seq", "event_time"), ["session_id", "seq"]).select(
        "session_id", "seq", "visible_id",
        F.struct(F.when(F.col("assignment_pos").isNotNull(), F.col("course_pos")).alias("course_pos"),
                 "assignment_pos").alias("_shown"),
        F.struct(F.unix_micros("event_time").alias("at")).alias("_time"))
    starts = previous_value(rows, ["session_id"], "seq", "_shown", chunk_rows, "_before").filter(
        ~F.col("_shown").eqNullSafe(F.col("_before"))).drop("_before")
    ends = next_value(starts, ["session_id"], "seq", "_time", chunk_rows, "_end")
    micros = F.col("_end.at") - F.col("_time.at")
    return ends.filter(F.col("_shown.assignment_pos").isNotNull()).select(
        "session_id", "seq", "_shown.*", F.col("visible_id").alias("assignment_id"),
        F.when(micros >= 0, micros).alias("micros"))


def assignment_viewing_time(visits: DataFrame) -> DataFrame:
    """Per assignment: its visits and sessions, and the total and median length in seconds.

    ``visits`` is the result of :func:`assignment_visits`, written once by the caller.
    """
    totals = visits.groupBy(*_ASSIGNMENT, "assignment_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.countDistinct("session_id").alias("n_sessions"),
        F.count("micros").alias("n_timed"), (F.sum("micros") / 1e6).alias("total_seconds"))
    medians = exact_medians(visits, _ASSIGNMENT, "micros")
    return totals.join(medians, _ASSIGNMENT, "left").select(
        *_ASSIGNMENT, "assignment_id", "n_visits", "n_sessions", "n_timed", "total_seconds",
        (F.col("median") / 1e6).alias("median_seconds"))


def command_copies(catalog: DataFrame, assignments: DataFrame, replay_with_actions: DataFrame) -> DataFrame:
    """Per command that an assignment offers: sessions that saw it, sessions that copied it, copies.

    A copy counts for the assignment on screen if that offers exactly the copied text.
    Commands that nobody saw or copied have zeros.
    """
    commands = F.array_distinct(F.flatten(F.filter("run.commands", lambda c: c.isNotNull())))
    offered = assignments.select(*_ASSIGNMENT, F.explode(commands).alias("command")).filter("command <> ''")
    seen = materialize(replay_with_actions.join(
        shown_positions(catalog, replay_with_actions), ["course_pos", "term", "visible_id"]).select(
        "session_id", *_ASSIGNMENT, F.when(is_action(COPY_COMMAND), F.col("arg")).alias("command")))
    shown = seen.groupBy(*_ASSIGNMENT).agg(F.countDistinct("session_id").alias("n_sessions_shown"))
    copied = seen.filter("command is not null").groupBy(*_ASSIGNMENT, "command").agg(
        F.countDistinct("session_id").alias("n_sessions_copied"), F.count(F.lit(1)).alias("n_copies"))
    return (offered.join(shown, _ASSIGNMENT, "left").join(copied, [*_ASSIGNMENT, "command"], "left")
            .select(*_ASSIGNMENT, "command", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                               ("n_sessions_shown", "n_sessions_copied", "n_copies")]))


def search_click_through(replay_with_actions: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per search text: how many searches led to a menu click, and how far down it was.

    A search is clicked when a valid menu click comes before the session's next search
    or course click.  Only these three kinds of rows are kept, so a search is clicked
    exactly when the next row is a menu click.
    """
    position = picked_position(F.col("n_matches"))
    events = replay_with_actions.filter(
        is_action(SEARCH) | is_action(SELECT_COURSE) | position.isNotNull()).select(
        "session_id", "seq", "term", is_action(SEARCH).alias("_search"),
        F.struct(position.alias("menu_pos")).alias("_event"))
    searches = next_value(events, ["session_id"], "seq", "_event", chunk_rows, "_then").filter("_search")
    return searches.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_searches"), F.count("_then.menu_pos").alias("n_clicked"),
        F.avg("_then.menu_pos").alias("mean_menu_pos"))
