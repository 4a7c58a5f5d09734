"""Replaying browsing sessions into the state the page showed after each action.

A session starts on the first course (least ``course_pos``), that course's first
assignment and an empty search term.  Then, in ``seq`` order:

* ``select_course(id)``: the least ``course_pos`` with that exact id, else the
  first course; the term is cleared and the course's first assignment is
  selected (NULL when it has none);
* ``search(text)``: the term becomes the trimmed text; when the course has
  matches, the selection is kept if a match has its id, otherwise the first
  match is selected; with no matches the selection is kept but not visible;
* ``select_assignment(n)``: when ``n`` is plain ASCII digits below the number of
  matches, match ``n`` (catalog order) is selected;
* anything else, or a NULL argument, changes nothing.

How it runs on Spark:

* course and term are "last event" values, computed with the skew-safe
  :func:`~syllabus.operators.scan.fill_forward`;
* matches depend only on the course clicked and the term, so they are computed once per
  distinct pair from the course row and joined to the actions;
* a course click, a valid pick, or a search whose matches all share one id sets the
  selection outright, and a search matching every id of the course cannot change it; all
  other searches depend on the selection before them, which
  :mod:`~syllabus.operators.selection` follows in stretches of each session at a time.

An optional per-session initial state lets a replay resume after rows that were
already applied (incremental and streaming replays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syllabus.functions.text import lowered_texts, texts_match, trim_term
from syllabus.operators.scan import CHUNK_ROWS, fill_forward, with_chunks
from syllabus.operators.selection import STRETCH_ROWS, replay_selected
from syllabus.schema import SEARCH, SELECT_ASSIGNMENT, SELECT_COURSE
from syllabus.session import materialize

REPLAY_COLUMNS = ["session_id", "seq", "course_pos", "course_id", "term",
                  "selected_id", "visible_id", "status"]


def is_action(action: str) -> Column:
    """The row is this action, spelled exactly, and has an argument."""
    return (F.col("action") == F.lit(action)) & F.col("arg").isNotNull()


def picked_position(n_matches: Column) -> Column:
    """Menu position that a menu click selects; NULL for other rows and invalid clicks."""
    position = F.when(is_action(SELECT_ASSIGNMENT) & F.col("arg").rlike(r"^[0-9]+\z"),
                      F.expr("try_cast(arg as bigint)"))
    return F.when(position < n_matches, position)


def course_lookup(catalog: DataFrame) -> DataFrame:
    """``id -> least course_pos``: where a course click with that id lands."""
    return catalog.groupBy(F.col("id").alias("_click_id")).agg(
        F.min("course_pos").alias("_hit_pos"))


def match_lists(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Adds the course and its matching assignment ids, in catalog order, to each page.

    A page is a ``term`` on the course that ``clicked_id`` leads to, or on ``from_pos`` where
    no course was clicked.  Texts are lowered once per course, not again for every term.
    """
    first_pos = catalog.select(F.min("course_pos")).scalar()
    ids = F.col("assignments.id")
    courses = catalog.select(
        F.col("course_pos").alias("_cpos"), F.col("id").alias("course_id"), ids.alias("_ids"),
        F.transform("assignments", lowered_texts).alias("_texts"),
        F.size(F.array_distinct(ids)).alias("n_distinct_ids"))
    landed = pages.join(course_lookup(catalog), F.col("clicked_id") == F.col("_click_id"), "left").select(
        *pages.columns, F.when(F.col("clicked_id").isNull(), F.col("from_pos"))
        .otherwise(F.coalesce("_hit_pos", first_pos)).alias("course_pos"))
    found = landed.join(courses, F.col("course_pos") == F.col("_cpos"), "left").withColumn(
        "match_ids", F.filter("_ids", lambda _, i: texts_match(F.get("_texts", i), F.lower("term"))))
    return found.select(*pages.columns, "course_pos", "course_id", "match_ids", "n_distinct_ids",
                        F.size(F.array_distinct("match_ids")).alias("n_distinct_matches"))


def replay_selection(catalog: DataFrame, actions: DataFrame,
                     initial_state: DataFrame | None = None,
                     keep_actions: bool = False,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """State after every action: course, term, selected and visible id, status.

    ``actions`` has ``session_id``, ``seq``, ``action`` and ``arg``; rows with the same session
    and ``seq`` are copies, of which one counts.  It is read more than once, so it should be
    a stored table.  ``initial_state`` (``session_id, course_pos, term, selected_id``)
    gives the state before a session's first given action; sessions without
    one start fresh.  With ``keep_actions`` the action, its argument and the number
    of matches in the menu are kept next to the state they led to.  ``chunk_rows`` is the
    most rows of a session that are handled together (see :mod:`syllabus.operators.scan`).
    """
    first_pos = catalog.select(F.min("course_pos")).scalar()
    first_sel = catalog.select(
        F.min_by(F.get(F.col("assignments.id"), 0), F.col("course_pos"))).scalar()

    # The same chunks, in the same order, serve for copies, courses and terms.
    rows = with_chunks(actions.select("session_id", "seq", "action", "arg"), ["session_id"], "seq",
                       min(chunk_rows, STRETCH_ROWS))
    before = F.lag("seq").over(Window.partitionBy("session_id", "_chunk").orderBy("seq"))
    rows = rows.withColumn("_before", before).filter("_before is null or _before <> seq").drop("_before")

    # Course and term: last click / last search (a click clears the term).
    events = rows.select(
        "*",
        F.when(is_action(SELECT_COURSE), F.col("arg")).alias("_click"),
        F.when(is_action(SELECT_COURSE), F.lit(""))
        .when(is_action(SEARCH), trim_term(F.col("arg"))).alias("_term"))
    filled = fill_forward(events, ["session_id"], "seq", ["_click", "_term"])
    start = [first_pos.alias("from_pos"), F.lit("").alias("_from_term"), first_sel.alias("start_id")]
    if initial_state is not None:
        filled = filled.join(initial_state.select("session_id", F.struct(
            "course_pos", "term", "selected_id").alias("_init")), "session_id", "left")
        known = F.col("_init").isNotNull()
        start = [F.when(known, F.col("_init.course_pos")).otherwise(first_pos).alias("from_pos"),
                 F.coalesce("_init.term", F.lit("")).alias("_from_term"),
                 F.when(known, F.col("_init.selected_id")).otherwise(first_sel).alias("start_id")]
    state = materialize(filled.select(
        "session_id", "seq", "_chunk", "action", "arg", F.col("_click_filled").alias("clicked_id"),
        "_term_filled", *start).withColumn("term", F.coalesce("_term_filled", "_from_term"))
        .drop("_term_filled", "_from_term"))

    # Matches per distinct page, joined back to every action.
    page = ["clicked_id", "from_pos", "term"]
    matches = materialize(match_lists(catalog, state.select(*page).distinct()))
    shown = matches.select(*[F.col(c).alias(f"_{c}") for c in page],
                           *[c for c in matches.columns if c not in page])
    # Rows are sorted by the hash first, which is faster than comparing long texts.
    same_page = [F.xxhash64(*page) == F.xxhash64(*[f"_{c}" for c in page]),
                 *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in page]]
    # The stored lists of matches are small, but take much room once they are read.
    state = state.join(shown.hint("merge"), same_page, "left")

    ids = F.col("match_ids")
    n = F.coalesce(F.size(ids), F.lit(0))
    pick = picked_position(n)
    # A search whose matches all share one id selects it whatever came before.
    single = is_action(SEARCH) & (F.col("n_distinct_matches") == 1)
    # The selection is always one of the course's ids, so a search matching
    # every id of the course cannot change it.
    covers_all = F.col("n_distinct_matches") == F.col("n_distinct_ids")
    extra = ["action", "arg"] if keep_actions else []
    folded = replay_selected(state.select(
        "session_id", "seq", "_chunk", *extra, "course_pos", "course_id", "term",
        n.cast("int").alias("n_matches"), "start_id",
        F.coalesce(is_action(SELECT_COURSE) | pick.isNotNull() | single, F.lit(False)).alias("is_set"),
        F.get(ids, F.coalesce(pick.cast("int"), F.lit(0))).alias("set_id"),
        F.when(is_action(SEARCH) & (n > 0) & ~covers_all & ~single, ids).alias("search_ids")))

    status = (F.when(F.col("n_matches") > 0, F.lit("ok"))
              .when(F.col("term") != F.lit(""), F.lit("no_results"))
              .otherwise(F.lit("no_assignments")))
    extra = ["action", "arg", "n_matches"] if keep_actions else []
    return folded.select(
        "session_id", "seq", "course_pos", "course_id", "term", "selected_id",
        F.when(status == "ok", F.col("selected_id")).alias("visible_id"),
        status.alias("status"), *extra)
