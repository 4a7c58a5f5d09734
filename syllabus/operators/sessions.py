"""Analytics over the action log and its replayed states.

These aggregate by a key (session, course, term, assignment) with partial
aggregation before the shuffle, so a very active session or a very common term
never gathers its raw rows in one task.  Per-row ordering questions (previous
state, later arrivals) use the range-chunked scans of
:mod:`syllabus.operators.scan` instead of one window per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syllabus.functions.colors import resolved_accent
from syllabus.functions.text import assignment_matches, trim_term
from syllabus.operators.replay import course_lookup, is_action
from syllabus.operators.scan import CHUNK_ROWS, earlier_count, extremes_around, previous_value
from syllabus.operators.summary import n_assignments
from syllabus.schema import SEARCH, SELECT_COURSE
from syllabus.session import materialize

# Longest gram used to index search texts (see term_match_counts).
GRAM = 3
# Parts that a session's late and overtaking actions are dealt to.
SHARES = 16


def search_rows(actions: DataFrame) -> DataFrame:
    """Search actions with a text, plus ``term``: the trimmed text, case kept."""
    return (actions.filter((F.col("action") == F.lit(SEARCH)) & F.col("arg").isNotNull())
            .withColumn("term", trim_term(F.col("arg"))))


def course_selection_counts(catalog: DataFrame, actions: DataFrame) -> DataFrame:
    """Per course: clicks landing on it and how many were unknown-id fallbacks.

    Clicks are first counted per distinct argument (partial aggregation absorbs a
    hot argument), then the much smaller argument table is resolved to courses.
    """
    first_pos = catalog.select(F.min("course_pos")).scalar()
    per_arg = (actions.filter((F.col("action") == F.lit(SELECT_COURSE)) & F.col("arg").isNotNull())
               .groupBy("arg").agg(F.count(F.lit(1)).alias("_n")))
    resolved = per_arg.join(course_lookup(catalog), F.col("arg") == F.col("_click_id"), "left")
    landed = resolved.select(
        F.coalesce(F.col("_hit_pos"), first_pos).alias("course_pos"),
        "_n", F.col("_hit_pos").isNull().alias("_fallback"))
    counts = landed.groupBy("course_pos").agg(
        F.sum("_n").alias("n_selects"),
        F.sum(F.when(F.col("_fallback"), F.col("_n")).otherwise(0)).alias("n_fallback"))
    out = catalog.select("course_pos").join(counts, "course_pos", "left")
    return out.select("course_pos",
                      F.coalesce("n_selects", F.lit(0)).cast("bigint").alias("n_selects"),
                      F.coalesce("n_fallback", F.lit(0)).cast("bigint").alias("n_fallback"))


def _grams(text: Column, k: int) -> Column:
    """Distinct substrings of length ``k`` of a (lowered) text."""
    n = F.length(text) - F.lit(k - 1)
    return F.when(n >= 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), n), lambda i: F.substring(text, i, k))))


def term_matches(assignments: DataFrame, terms: DataFrame) -> DataFrame:
    """Each term in ``terms`` with the assignments that it matches.

    Substring search of many terms over many assignments is a join on an
    n-gram index instead of pairing every term with every assignment: each
    searchable field contributes its distinct 1-, 2- and 3-grams; a term can
    only occur in a field that holds all of its grams, so each term is joined
    to the assignments holding its rarest gram (of length ``min(len, 3)``) and
    those candidates are verified with the exact match rule.  The empty term,
    which matches every assignment, is left out.
    """
    lowered = terms.select("term", F.lower("term").alias("_lt"))
    term_grams = lowered.filter(F.length("_lt") >= GRAM).select(
        "term", "_lt", F.explode(_grams(F.col("_lt"), GRAM)).alias("gram"))
    # A term shorter than the gram length is its own (only) gram.
    short = lowered.filter((F.length("_lt") > 0) & (F.length("_lt") < GRAM)).select(
        "term", "_lt", F.col("_lt").alias("gram"))
    term_grams = materialize(term_grams.unionByName(short))

    texts = F.filter(F.concat(
        F.array(F.lower("title"), F.lower("summary")),
        F.coalesce(F.transform("tags", lambda t: F.lower(t)), F.array().cast("array<string>"))),
        lambda t: t.isNotNull())
    # Every distinct gram of an assignment, built on its own row (no shuffle),
    # kept only when some term uses it.
    grams = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.flatten(F.array(*[
        F.coalesce(_grams(t, k), F.array().cast("array<string>")) for k in range(1, GRAM + 1)])))))
    index = (assignments.select("course_pos", "assignment_pos", F.explode(grams).alias("gram"))
             .join(term_grams.select("gram").distinct(), "gram", "left_semi"))
    # The index feeds both the gram frequencies and the candidate join.
    index = materialize(index)
    frequency = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_freq"))

    # Written, so that Spark sees that it is smaller than the index, whose file is small too
    # but unpacks to far more rows.
    rarest = materialize(term_grams.join(frequency, "gram", "left").groupBy("term").agg(
        F.min_by("gram", F.coalesce("_freq", F.lit(0))).alias("gram")))
    # Each assignment meets all of its candidates at once, so that its texts are there once.
    candidates = rarest.join(index, "gram").groupBy("course_pos", "assignment_pos").agg(
        F.collect_list("term").alias("_terms"))
    searchable = assignments.select(
        "course_pos", "assignment_pos", F.struct("title", "summary", "tags").alias("_texts"))
    return candidates.join(searchable, ["course_pos", "assignment_pos"]).select(
        F.explode("_terms").alias("term"), "course_pos", "assignment_pos", "_texts").filter(
        assignment_matches(F.col("_texts"), F.lower("term"))).select(
        "term", "course_pos", "assignment_pos")


def term_match_counts(assignments: DataFrame, terms: DataFrame) -> DataFrame:
    """Catalog-wide number of assignments matching each term in ``terms``."""
    counts = term_matches(assignments, terms).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_matches"))
    total = assignments.select(F.count(F.lit(1))).scalar()
    return (terms.join(counts, "term", "left")
            .select("term", F.when(F.lower("term") == "", total)
                    .otherwise(F.coalesce("n_matches", F.lit(0))).cast("bigint").alias("n_matches")))


def search_term_matches(assignments: DataFrame, actions: DataFrame) -> DataFrame:
    """Per typed term: times searched and catalog-wide matches."""
    counts = search_rows(actions).groupBy("term").agg(F.count(F.lit(1)).alias("n_actions"))
    # One row per distinct term, read by both the matcher and the final join.
    counts = materialize(counts)
    matches = term_match_counts(assignments, counts.select("term"))
    return counts.join(matches, "term").select("term", "n_actions", "n_matches")


def search_term_matches_by_course(catalog: DataFrame, assignments: DataFrame,
                                  actions: DataFrame) -> DataFrame:
    """Per typed term and course it reaches: times searched and matches in that course.

    The empty term reaches every course that has assignments, with all of them.
    """
    counts = materialize(search_rows(actions).groupBy("term").agg(F.count(F.lit(1)).alias("n_actions")))
    found = term_matches(assignments, counts.select("term")).groupBy("term", "course_pos").agg(
        F.count(F.lit(1)).alias("n_matches"))
    everything = catalog.select(
        F.lit("").alias("term"), "course_pos",
        F.size(F.col("assignments.id")).cast("bigint").alias("n_matches")).filter("n_matches > 0")
    return (found.unionByName(everything).join(counts, "term")
            .join(catalog.select("course_pos", F.col("id").alias("course_id")), "course_pos")
            .select("term", "course_pos", "course_id", "n_actions", "n_matches"))


def last_clicked(actions: DataFrame) -> DataFrame:
    """Per session: the course id it clicked last, NULL without a course click.

    Nothing else decides which course a session ends on, so no replay is needed.
    """
    return actions.groupBy("session_id").agg(F.max_by("arg", F.when(
        is_action(SELECT_COURSE), F.col("seq"))).alias("clicked_id"))


def final_page_header(catalog: DataFrame, actions: DataFrame) -> DataFrame:
    """The course header that each session's final page shows, defaults applied."""
    first_pos = catalog.select(F.min("course_pos")).scalar()
    landed = last_clicked(actions).join(
        course_lookup(catalog), F.col("clicked_id") == F.col("_click_id"), "left").select(
        "session_id", F.coalesce("_hit_pos", first_pos).alias("course_pos"))
    return landed.join(catalog, "course_pos").select(
        "session_id", "course_pos", F.col("id").alias("course_id"), "code", "name", "summary",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        resolved_accent(F.col("accent")).alias("accent"))


def course_cards_for_selection(catalog: DataFrame, actions: DataFrame) -> DataFrame:
    """The cards that are active for the course id each session selected last.

    Several courses may share the id.  When none has it, the first course, which the page
    falls back to, stands there inactive.  A session without a course click has the first
    course's id selected.
    """
    card = F.struct("course_pos", F.col("id").alias("course_id"), "code", "name", "summary",
                    n_assignments().alias("n_assignments"))
    first = catalog.select(F.min_by(card, "course_pos")).scalar()
    selected = last_clicked(actions).select(
        "session_id", F.coalesce("clicked_id", first["course_id"]).alias("selected_id"))
    cards = catalog.select(F.col("id").alias("_id"), card.alias("_card"))
    return selected.join(cards, F.col("selected_id") == F.col("_id"), "left").select(
        "session_id", "selected_id", F.coalesce("_card", first).alias("card"),
        F.col("_id").isNotNull().alias("is_active")).filter("card is not null").select(
        "session_id", "selected_id", "card.*", "is_active")


def session_summary(actions: DataFrame, replay: DataFrame) -> DataFrame:
    """One row per session: counts, time span and where it ended."""
    totals = actions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count(F.when(F.col("action") == SELECT_COURSE, 1)).alias("n_course_clicks"),
        F.count(F.when(F.col("action") == SEARCH, 1)).alias("n_searches"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))
    final = replay.groupBy("session_id").agg(F.max_by(
        F.struct("course_id", "selected_id", "status"), F.col("seq")).alias("f"))
    return totals.join(final, "session_id").select(
        "session_id", "n_actions", "n_course_clicks", "n_searches",
        "first_event_time", "last_event_time",
        F.col("f.course_id").alias("final_course_id"),
        F.col("f.selected_id").alias("final_selected_id"),
        F.col("f.status").alias("final_status"))


def final_states(replay: DataFrame) -> DataFrame:
    """The replayed state at each session's greatest ``seq``."""
    last = replay.groupBy("session_id").agg(
        F.max_by(F.struct(*[c for c in replay.columns if c != "session_id"]),
                 F.col("seq")).alias("s"))
    return last.select("session_id", "s.*")


def course_transitions(catalog: DataFrame, replay: DataFrame) -> DataFrame:
    """Counts of consecutive replayed states that changed course.

    The state before a session's first row is the first course.  The previous
    state comes from the skew-safe :func:`previous_value` scan.
    """
    first_pos = catalog.select(F.min("course_pos")).scalar()
    states = replay.select("session_id", "seq", F.struct("course_pos").alias("_c"))
    with_prev = previous_value(states, ["session_id"], "seq", "_c", name="_p")
    moves = with_prev.select(
        "session_id",
        F.coalesce(F.col("_p.course_pos"), first_pos).alias("from_pos"),
        F.col("_c.course_pos").alias("to_pos"))
    moves = moves.filter(~F.col("from_pos").eqNullSafe(F.col("to_pos")))
    return moves.groupBy("from_pos", "to_pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("session_id").alias("n_sessions"))


def assignment_visibility_counts(replay: DataFrame) -> DataFrame:
    """Per (course, visible assignment id): replay rows and distinct sessions."""
    return (replay.filter(F.col("visible_id").isNotNull())
            .groupBy("course_pos", F.col("visible_id").alias("assignment_id"))
            .agg(F.count(F.lit(1)).alias("n_actions"),
                 F.countDistinct("session_id").alias("n_sessions")))


def search_outcomes_by_session(replay_with_actions: DataFrame) -> DataFrame:
    """Per session with searches: searches, empty results and blank terms."""
    searches = replay_with_actions.filter(
        (F.col("action") == SEARCH) & F.col("arg").isNotNull())
    return searches.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count(F.when(F.col("status") == "no_results", 1)).alias("n_no_results"),
        F.count(F.when(F.col("term") == "", 1)).alias("n_blank"))


def zero_result_terms_top(replay_with_actions: DataFrame, limit: int = 100) -> DataFrame:
    """The terms that most often left an empty menu, ranked (ties by term).

    Counts per term with partial aggregation, then a distributed top-k
    (``orderBy`` + ``limit`` plans as TakeOrderedAndProject); only the kept rows
    are numbered.
    """
    empty = replay_with_actions.filter(
        (F.col("action") == SEARCH) & F.col("arg").isNotNull()
        & (F.col("status") == "no_results"))
    counts = empty.groupBy("term").agg(F.count(F.lit(1)).alias("n_actions"))
    top = counts.orderBy(F.col("n_actions").desc(), F.col("term").asc()).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("n_actions").desc(), F.col("term").asc()))
    return top.select("term", "n_actions", rank.cast("int").alias("rank"))


def shown_positions(catalog: DataFrame, replay: DataFrame) -> DataFrame:
    """Position of the assignment each replayed row shows.

    The least position among the matches of the row's term whose id is the
    visible id.  Evaluated once per distinct (course, term, visible id) on the
    course row, then joined back.
    """
    triples = (replay.filter(F.col("visible_id").isNotNull())
               .select("course_pos", "term", "visible_id").distinct())
    courses = catalog.select(F.col("course_pos").alias("_cpos"), "assignments")
    joined = triples.join(courses, F.col("course_pos") == F.col("_cpos"))
    lowered = F.lower(F.col("term"))
    positions = F.filter(
        F.transform("assignments", lambda a, i: F.when(
            (a["id"] == F.col("visible_id")) & assignment_matches(a, lowered), i)),
        lambda x: x.isNotNull())
    return joined.select("course_pos", "term", "visible_id",
                         F.get(positions, 0).cast("bigint").alias("assignment_pos"))


def replay_visible_details(catalog: DataFrame, replay: DataFrame,
                           loaded_previews: DataFrame, assignments: DataFrame) -> DataFrame:
    """After every replayed action: the shown assignment's title and preview."""
    shown = shown_positions(catalog, replay)
    rows = replay.join(shown, ["course_pos", "term", "visible_id"], "left")
    info = loaded_previews.select("course_pos", "assignment_pos", "preview_type", "load_status") \
        .join(assignments.select("course_pos", "assignment_pos", "title"),
              ["course_pos", "assignment_pos"])
    out = rows.join(info, ["course_pos", "assignment_pos"], "left")
    return out.select("session_id", "seq", "course_pos", "visible_id", "assignment_pos",
                      "title", "preview_type", "load_status")


def late_arrivals(actions: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Actions that arrived after a later action of the same session, and after how many.

    A skew-safe scan finds the rows that were overtaken or overtook another; all others
    are done.  The overtaking pairs among them are counted as in a merge sort.  Ranges of
    ``seq`` are halved again and again, so any two rows are in different halves of exactly one
    range.  There, a row of the lower half counts those of the upper half that arrived
    before it.  Each row takes part once for each halving, whatever the pairs are.
    """
    rows = actions.select(
        "session_id", "seq", "received_at", F.unix_micros("received_at").alias("_arrival"))
    involved = extremes_around(rows, ["session_id"], "seq", "_arrival", chunk_rows).select(
        *rows.columns, (F.col("later_min") < F.col("_arrival")).alias("_late"),
        (F.col("earlier_max") > F.col("_arrival")).alias("_overtook")).filter("_late or _overtook")

    # Numbers that differ first in bit k, counted from the lowest, share all bits above it.
    # Turning the sign bit makes the order of the bits that of the numbers.  Rows are dealt
    # one by one, since each becomes many below and a session may hold most of them.
    involved = materialize(involved.withColumn("_bits", F.col("seq").bitwiseXOR(F.lit(-2 ** 63)))
                           .repartition("session_id", "seq"))
    # Joined by a share of the session, not by all of it: one task would get the session, and
    # Spark would leave it there for the counting.
    spread = involved.groupBy("session_id").agg(
        F.expr("bit_or(_bits) ^ bit_and(_bits)").alias("_differ")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64("seq"), F.lit(SHARES)).cast("int")
    halves = (involved.withColumn("_share", share).join(spread, ["session_id", "_share"])
              .withColumn("_level", F.explode(F.filter(
                  F.sequence(F.lit(0), F.lit(63)), lambda k: F.call_function("getbit", "_differ", k) == 1)))
              .withColumn("_upper", F.call_function("getbit", "_bits", F.col("_level")) == 1)
              .filter("if(_upper, _overtook, _late)")
              .select("session_id", "seq", "received_at", "_arrival", "_level", "_upper", F.expr(
                  "shiftrightunsigned(shiftrightunsigned(_bits, _level), 1)").alias("_range")))
    # A range that differs in bit k holds at most 2 ** (k + 1) actions.
    counted = earlier_count(halves, ["session_id", "_level", "_range"], "_arrival", "_upper",
                            chunk_rows, "_n", F.col("_level") + 1 >= chunk_rows.bit_length() - 1)
    return (counted.filter("not _upper and _n > 0").groupBy("session_id", "seq", "received_at")
            .agg(F.sum("_n").alias("n_overtaking")))


# --- approximate summaries --------------------------------------------------

def approx_distinct_terms_daily(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct lowercased search terms.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the error
    well inside 5%.  Sketches merge across tasks, so a busy day does not gather
    its terms in one place.
    """
    searches = search_rows(actions).filter(F.col("event_time").isNotNull())
    # The UTC calendar day from epoch seconds, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    return searches.groupBy(utc_day.alias("day")) \
        .agg(F.approx_count_distinct(F.lower("term"), rsd).alias("n_terms_est")) \
        .select("day", F.col("n_terms_est").cast("bigint"))


def approx_sessions_per_course(replay: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per course: HyperLogLog++ estimate of sessions that were ever on it."""
    return replay.groupBy("course_pos").agg(
        F.approx_count_distinct("session_id", rsd).cast("bigint").alias("n_sessions_est"))


def approx_session_length_quantiles(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of actions per session.

    ``percentile_approx`` returns observed values with rank error about
    ``1/accuracy`` of the session count, far inside a 1% bound.
    """
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("L"))
    qs = [0.5, 0.9, 0.99]
    est = lengths.agg(F.percentile_approx("L", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("n")
    )).alias("z")).select(F.col("z.q").cast("double").alias("q"),
                          F.col("z.n").cast("bigint").alias("n_actions"))


def approx_top_terms(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent search terms (case kept) with their counts.

    Counts are exact (a distributed aggregation with map-side combine), which
    satisfies any stated error bound; the top-k is a distributed
    TakeOrderedAndProject, ties broken by term.
    """
    counts = search_rows(actions).groupBy("term").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("term").asc()).limit(k)


def final_page_state(catalog: DataFrame, replay: DataFrame, assignments: DataFrame,
                     loaded_previews: DataFrame) -> DataFrame:
    """Each session's final page: course card, filtered menu and shown detail.

    One row per session.  The card is the session's current course (every
    other card differs from it only by being inactive, see ``course_cards``);
    ``menu`` is the filtered menu for the final term; the detail columns
    describe the visible assignment (NULL when nothing is shown), with run
    blocks labelled for display, file links encoded and the preview body
    attached when it loaded.  Menus are built once per distinct
    (course, term) and details once per shown assignment, then joined to the
    sessions.
    """
    from syllabus.functions.links import encode_uri
    from syllabus.operators.flatten import DEFAULT_RUN_LABEL

    finals = final_states(replay)
    pairs = finals.select("course_pos", "term").distinct()
    courses = catalog.select(
        F.col("course_pos").alias("_cpos"), "code", "name", F.col("summary").alias("course_summary"),
        F.coalesce(F.size(F.col("assignments.id")), F.lit(0)).cast("bigint").alias("n_assignments"),
        "assignments")
    lowered = F.lower(F.col("term"))
    hits = F.filter(F.transform("assignments", lambda a, i: F.struct(
        i.cast("bigint").alias("assignment_pos"), a["id"].alias("assignment_id"),
        a["title"].alias("title"), assignment_matches(a, lowered).alias("_hit"))),
        lambda x: x["_hit"])
    menus = pairs.join(courses, F.col("course_pos") == F.col("_cpos")).select(
        "course_pos", "term", "code", "name", "course_summary", "n_assignments",
        F.transform(hits, lambda m, i: F.struct(
            i.cast("bigint").alias("menu_pos"), m["assignment_pos"].alias("assignment_pos"),
            m["assignment_id"].alias("assignment_id"), m["title"].alias("title"))).alias("menu"))

    shown = shown_positions(catalog, finals)
    run_blocks = F.transform(
        F.coalesce("run", F.array().cast("array<struct<label:string,commands:array<string>>>")),
        lambda b: F.struct(F.coalesce(F.nullif(b["label"], F.lit("")),
                                      F.lit(DEFAULT_RUN_LABEL)).alias("label"),
                           b["commands"].alias("commands")))
    files = F.transform(
        F.coalesce("files", F.array().cast("array<struct<label:string,path:string>>")),
        lambda f: F.struct(f["label"].alias("label"), f["path"].alias("path"),
                           encode_uri(f["path"]).alias("href")))
    details = assignments.select(
        "course_pos", "assignment_pos", F.col("title").alias("detail_title"),
        F.coalesce("date", F.lit("")).alias("detail_date"),
        F.coalesce("summary", F.lit("")).alias("detail_summary"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("detail_tags"),
        run_blocks.alias("run_blocks"), files.alias("files")
    ).join(loaded_previews.select(
        "course_pos", "assignment_pos", "preview_type",
        F.col("label").alias("preview_label"), F.col("href").alias("preview_href"),
        F.col("load_status").alias("preview_status"), F.col("text").alias("preview_text")),
        ["course_pos", "assignment_pos"])

    page = (finals.join(menus, ["course_pos", "term"], "left")
            .join(shown, ["course_pos", "term", "visible_id"], "left")
            .join(details, ["course_pos", "assignment_pos"], "left"))
    return page.select(
        "session_id", F.col("seq").alias("last_seq"), "course_pos", "course_id", "code", "name",
        "course_summary", "n_assignments", "term", "status", "selected_id", "visible_id",
        "menu", "assignment_pos", "detail_title", "detail_date", "detail_summary", "detail_tags",
        "run_blocks", "files", "preview_type", "preview_label", "preview_href",
        "preview_status", "preview_text")


def course_engagement(catalog: DataFrame, replay_with_actions: DataFrame) -> DataFrame:
    """Per course: sessions and actions spent on it, its searches and what they showed.

    One row per valid course, zeros for courses nobody reached: ``n_sessions``
    (distinct sessions with a replayed state on the course), ``n_actions``
    (replayed actions that left the page on it), ``n_searches`` and
    ``n_no_result_searches`` (search actions made on it, and those that left an
    empty menu), ``n_assignments_shown`` (distinct assignment ids it showed).
    One aggregation by course; Spark plans the two distinct counts with partial
    aggregation, so a popular course does not gather its rows in one task.
    """
    is_search = (F.col("action") == F.lit(SEARCH)) & F.col("arg").isNotNull()
    per_course = replay_with_actions.groupBy("course_pos").agg(
        F.countDistinct("session_id").alias("n_sessions"),
        F.count(F.lit(1)).alias("n_actions"),
        F.count(F.when(is_search, 1)).alias("n_searches"),
        F.count(F.when(is_search & (F.col("status") == "no_results"), 1))
        .alias("n_no_result_searches"),
        F.countDistinct("visible_id").alias("n_assignments_shown"))
    out = catalog.select("course_pos").join(per_course, "course_pos", "left")
    return out.select("course_pos", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("n_sessions", "n_actions", "n_searches", "n_no_result_searches",
                  "n_assignments_shown")])
