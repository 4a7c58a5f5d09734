"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant reads the input tables as views named ``courses``,
``file_blobs`` and ``interactions`` and returns what the job of the same name
in :mod:`syllabus.plans.queries` returns.  The tests run both and compare.
DuckDB lists are one-based; positions here are shifted to zero-based.
"""

# Valid courses and their assignments, shared by the statements below.
_CATALOG = """
WITH valid AS (
  SELECT * FROM courses
  WHERE course_pos IS NOT NULL AND id IS NOT NULL AND code IS NOT NULL
    AND name IS NOT NULL AND summary IS NOT NULL AND assignments IS NOT NULL
    AND len(list_filter(assignments, lambda a: a IS NULL OR a.id IS NULL OR a.title IS NULL
            OR (a.preview IS NOT NULL AND a.preview.path IS NULL))) = 0
),
asg AS (
  SELECT course_pos, id AS course_id,
         generate_subscripts(assignments, 1) - 1 AS assignment_pos,
         unnest(assignments) AS a
  FROM valid
),
links AS (
  SELECT course_pos, assignment_pos, 'file' AS kind,
         generate_subscripts(a.files, 1) - 1 AS file_pos,
         unnest(a.files) AS f
  FROM asg
  UNION ALL
  SELECT course_pos, assignment_pos, 'preview', NULL, a.preview FROM asg
  WHERE a.preview IS NOT NULL
)
"""

# Literal match of the term 'urgent' on title, summary or one tag.
_URGENT = """(contains(lower(a.title), 'urgent')
   OR coalesce(contains(lower(a.summary), 'urgent'), false)
   OR coalesce(len(list_filter(a.tags, lambda t: contains(lower(t), 'urgent'))) > 0, false))"""

# Extension of a path and its preview class.
_EXT = "lower(CASE WHEN instr({p}, '.') = 0 THEN {p} ELSE regexp_extract({p}, '[^.]*$') END)"
_TYPE = ("CASE WHEN {e} IN ('html', 'htm', 'pdf') THEN 'iframe' "
         "WHEN {e} IN ('py', 'js', 'ts', 'tsx', 'css', 'md', 'txt', 'json', 'csv', "
         "'yaml', 'yml', 'ipynb') THEN 'code' END")


def _ext(p: str) -> str:
    return _EXT.format(p=p)


def _ptype(p: str) -> str:
    return _TYPE.format(e=_ext(p))


def _href(p: str) -> str:
    """encodeURI: DuckDB's url_encode keeps A-Z a-z 0-9 - _ . ~; restore the rest."""
    out = f"url_encode({p})"
    for esc, ch in [("%21", "!"), ("%2A", "*"), ("%27", "''"), ("%28", "("), ("%29", ")"),
                    ("%3B", ";"), ("%2C", ","), ("%2F", "/"), ("%3F", "?"), ("%3A", ":"),
                    ("%40", "@"), ("%26", "&"), ("%3D", "="), ("%2B", "+"), ("%24", "$"),
                    ("%23", "#")]:
        out = f"replace({out}, '{esc}', '{ch}')"
    return out


def _hex_pair(h: str, i: int) -> str:
    d = "'0123456789abcdef'"
    return (f"((instr({d}, lower(substr({h}, {i}, 1))) - 1) * 16 "
            f"+ instr({d}, lower(substr({h}, {i + 1}, 1))) - 1)")


_ACCENT = "coalesce(nullif(accent, ''), '#7ff0d5')"
_DIGITS = f"regexp_replace({_ACCENT}, '^([^#]*)#', '\\1')"
_HEX6 = (f"CASE WHEN regexp_full_match({_DIGITS}, '[0-9a-fA-F]{{6}}') THEN {_DIGITS} "
         f"WHEN regexp_full_match({_DIGITS}, '[0-9a-fA-F]{{3}}') THEN "
         f"regexp_replace({_DIGITS}, '(.)', '\\1\\1', 'g') END")
_RGB = ", ".join(f"CAST({_hex_pair(_HEX6, i)} AS INTEGER) AS {c}"
                 for i, c in [(1, "r"), (3, "g"), (5, "b")])

URGENT_ASSIGNMENTS = _CATALOG + f"""
SELECT course_pos, assignment_pos, a.id AS assignment_id, a.title AS title
FROM asg WHERE {_URGENT}
"""

SEARCH_ASSIGNMENTS = _CATALOG + f"""
SELECT course_pos, assignment_pos, course_id, a.id AS assignment_id, a.title AS title
FROM asg WHERE {_URGENT}
"""

CATALOG_LOAD_PARQUET = _CATALOG + """
SELECT course_pos, id, code, name, summary, accent, tags,
       len(assignments) AS n_assignments,
       list_transform(assignments, lambda a: a.id) AS assignment_ids
FROM valid
"""

CATALOG_REJECTS = """
SELECT course_pos, list_filter([
  CASE WHEN id IS NULL THEN 'id' END,
  CASE WHEN code IS NULL THEN 'code' END,
  CASE WHEN name IS NULL THEN 'name' END,
  CASE WHEN summary IS NULL THEN 'summary' END,
  CASE WHEN assignments IS NULL THEN 'assignments' END,
  CASE WHEN len(list_filter(assignments, lambda a: a IS NULL OR a.id IS NULL)) > 0 THEN 'assignment.id' END,
  CASE WHEN len(list_filter(assignments, lambda a: a IS NULL OR a.title IS NULL)) > 0 THEN 'assignment.title' END,
  CASE WHEN len(list_filter(assignments, lambda a: a.preview IS NOT NULL AND a.preview.path IS NULL)) > 0
       THEN 'preview.path' END], lambda x: x IS NOT NULL) AS missing
FROM courses
WHERE NOT (course_pos IS NOT NULL AND id IS NOT NULL AND code IS NOT NULL
    AND name IS NOT NULL AND summary IS NOT NULL AND assignments IS NOT NULL
    AND len(list_filter(assignments, lambda a: a IS NULL OR a.id IS NULL OR a.title IS NULL
            OR (a.preview IS NOT NULL AND a.preview.path IS NULL))) = 0)
"""

CATALOG_TOTALS = _CATALOG + """
SELECT count(*) AS n_courses, coalesce(sum(len(assignments)), 0) AS n_assignments FROM valid
"""

ASSIGNMENTS_PER_COURSE = _CATALOG + """
SELECT course_pos, id AS course_id, len(assignments) AS n_assignments FROM valid
"""

EMPTY_COURSES = _CATALOG + """
SELECT course_pos, id AS course_id, code, name FROM valid WHERE len(assignments) = 0
"""

COURSE_CARDS = _CATALOG + """
SELECT course_pos, id AS course_id, code, name, summary, len(assignments) AS n_assignments,
       false AS is_active
FROM valid
"""

DEFAULT_SELECTION = _CATALOG + """
SELECT course_pos, id AS course_id, assignments[1].id AS first_assignment_id,
       course_pos = (SELECT min(course_pos) FROM valid) AS is_initial
FROM valid
"""

RESOLVE_ACCENTS = _CATALOG + f"""
SELECT course_pos, {_ACCENT} AS accent, {_RGB} FROM valid
"""

PAGE_LOAD_SUMMARY = _CATALOG + f"""
SELECT course_pos, id AS course_id, code, name, summary, len(assignments) AS n_assignments,
       id = (SELECT id FROM valid ORDER BY course_pos LIMIT 1) AS is_active,
       course_pos = (SELECT min(course_pos) FROM valid) AS is_initial,
       assignments[1].id AS first_assignment_id,
       {_ACCENT} AS accent, {_RGB}
FROM valid
"""

FLATTEN_ASSIGNMENTS = _CATALOG + """
SELECT course_pos, course_id, assignment_pos, a.id AS assignment_id, a.title AS title,
       a.date AS date, a.summary AS summary, a.tags AS tags, a.preview AS preview,
       a.run AS run, a.files AS files
FROM asg
"""

FLATTEN_COURSE_TAGS = _CATALOG + """
SELECT course_pos, generate_subscripts(tags, 1) - 1 AS tag_pos, unnest(tags) AS tag FROM valid
"""

FLATTEN_ASSIGNMENT_TAGS = _CATALOG + """
SELECT course_pos, assignment_pos, generate_subscripts(a.tags, 1) - 1 AS tag_pos,
       unnest(a.tags) AS tag
FROM asg
"""

FLATTEN_RUN_COMMANDS = _CATALOG + """
, blocks AS (
  SELECT course_pos, assignment_pos, generate_subscripts(a.run, 1) - 1 AS block_pos,
         unnest(a.run) AS b
  FROM asg
)
SELECT course_pos, assignment_pos, block_pos, coalesce(nullif(b.label, ''), '실행') AS label,
       unnest(CASE WHEN coalesce(len(b.commands), 0) = 0 THEN [NULL::BIGINT]
                   ELSE range(len(b.commands)) END) AS command_pos,
       unnest(CASE WHEN coalesce(len(b.commands), 0) = 0 THEN [NULL::VARCHAR]
                   ELSE b.commands END) AS command
FROM blocks
"""

ASSIGNMENT_DETAILS = _CATALOG + """
SELECT course_pos, assignment_pos, a.id AS assignment_id, a.title AS title,
       coalesce(a.date, '') AS date, coalesce(a.summary, '') AS summary,
       coalesce(a.tags, []::VARCHAR[]) AS tags,
       coalesce(len(a.run) > 0, false) AS has_run,
       coalesce(len(a.files) > 0, false) AS has_files,
       a.preview IS NOT NULL AS has_preview
FROM asg
"""

FILE_MANIFEST = _CATALOG + f"""
SELECT course_pos, assignment_pos, file_pos, f.label AS label, f.path AS path,
       {_href('f.path')} AS href
FROM links WHERE kind = 'file'
"""

MENU_STATUS = _CATALOG + f"""
SELECT v.course_pos, v.id AS course_id,
       coalesce((SELECT count(*) FROM asg WHERE asg.course_pos = v.course_pos AND {_URGENT}), 0)
         AS n_matches,
       CASE WHEN coalesce((SELECT count(*) FROM asg
                           WHERE asg.course_pos = v.course_pos AND {_URGENT}), 0) > 0
            THEN 'ok' ELSE 'no_results' END AS status
FROM valid v
"""

FILTERED_MENU = _CATALOG + f"""
SELECT course_pos, assignment_pos,
       row_number() OVER (PARTITION BY course_pos ORDER BY assignment_pos) - 1 AS menu_pos,
       a.id AS assignment_id, a.title AS title
FROM asg WHERE {_URGENT}
"""

RESOLVE_COURSE = _CATALOG + """
SELECT course_pos, id AS course_id, true AS is_fallback
FROM valid ORDER BY course_pos LIMIT 1
"""

RESOLVE_ASSIGNMENT = _CATALOG + f"""
SELECT course_pos, min(assignment_pos) AS assignment_pos,
       arg_min(a.id, assignment_pos) AS assignment_id, false AS kept
FROM asg WHERE {_URGENT} GROUP BY course_pos
"""

CLASSIFY_PATHS = _CATALOG + f"""
SELECT DISTINCT f.path AS path, {_ext('f.path')} AS ext, {_ptype('f.path')} AS preview_type
FROM links WHERE f.path IS NOT NULL
"""

ENCODE_LINKS = _CATALOG + f"""
SELECT DISTINCT f.path AS path, {_href('f.path')} AS href
FROM links WHERE f.path IS NOT NULL
"""

LINK_EXPORT = _CATALOG + f"""
SELECT course_pos, assignment_pos, kind, file_pos, f.label AS label, f.path AS path,
       {_href('f.path')} AS href, {_ptype('f.path')} AS preview_type
FROM links
"""

EXTENSION_BREAKDOWN = _CATALOG + f"""
SELECT {_ext('f.path')} AS ext, any_value({_ptype('f.path')}) AS preview_type,
       count(*) FILTER (WHERE kind = 'file') AS n_file_links,
       count(*) FILTER (WHERE kind = 'preview') AS n_previews
FROM links WHERE f.path IS NOT NULL GROUP BY 1
"""

RESOLVE_PREVIEWS = _CATALOG + f"""
SELECT course_pos, assignment_pos, {_ptype('a.preview.path')} AS preview_type,
       {_ptype('a.preview.path')} IS NOT NULL AS visible,
       CASE WHEN {_ptype('a.preview.path')} IS NOT NULL
            THEN coalesce(nullif(a.preview.label, ''), a.preview.path) END AS label,
       CASE WHEN {_ptype('a.preview.path')} IS NOT NULL THEN a.preview.path END AS path,
       CASE WHEN {_ptype('a.preview.path')} IS NOT NULL THEN {_href('a.preview.path')} END AS href
FROM asg
"""

_LOAD_STATUS = _CATALOG + f"""
, status AS (
  SELECT asg.course_pos, asg.assignment_pos, asg.a.id AS assignment_id,
         asg.a.preview.path AS path, {_ptype('asg.a.preview.path')} AS preview_type,
         CASE WHEN {_ptype('asg.a.preview.path')} = 'code' THEN
              CASE WHEN fb.path IS NOT NULL THEN 'loaded' ELSE 'failed' END
              ELSE 'not_applicable' END AS load_status
  FROM asg LEFT JOIN file_blobs fb ON fb.path = asg.a.preview.path
)
"""

FAILED_PREVIEWS = _LOAD_STATUS + """
SELECT course_pos, assignment_pos, assignment_id, path FROM status WHERE load_status = 'failed'
"""

PREVIEW_STATUS_BY_COURSE = _LOAD_STATUS + """
SELECT v.course_pos,
       count(s.assignment_pos) FILTER (WHERE s.preview_type IS NULL) AS n_hidden,
       count(s.assignment_pos) FILTER (WHERE s.preview_type = 'iframe') AS n_iframe,
       count(s.assignment_pos) FILTER (WHERE s.load_status = 'loaded') AS n_loaded,
       count(s.assignment_pos) FILTER (WHERE s.load_status = 'failed') AS n_failed
FROM valid v LEFT JOIN status s ON s.course_pos = v.course_pos
GROUP BY v.course_pos
"""

FILE_LINK_CHECK = _CATALOG + """
SELECT course_pos, assignment_pos, file_pos, f.path AS path,
       EXISTS (SELECT 1 FROM file_blobs fb WHERE fb.path = f.path) AS "exists"
FROM links WHERE kind = 'file' AND f.path IS NOT NULL
"""

ORPHAN_CONTENTS = _CATALOG + """
SELECT path, size_bytes, modified_at FROM file_blobs
WHERE path NOT IN (SELECT f.path FROM links WHERE f.path IS NOT NULL)
"""

COURSE_TAG_COUNTS = _CATALOG + """
, t AS (SELECT course_pos, unnest(tags) AS tag FROM valid)
SELECT tag, count(DISTINCT course_pos) AS n_courses, count(*) AS n_occurrences
FROM t WHERE tag IS NOT NULL GROUP BY tag
"""

ASSIGNMENT_TAG_COUNTS = _CATALOG + """
, t AS (SELECT course_pos, assignment_pos, unnest(a.tags) AS tag FROM asg)
SELECT tag, count(DISTINCT (course_pos, assignment_pos)) AS n_assignments,
       count(*) AS n_occurrences
FROM t WHERE tag IS NOT NULL GROUP BY tag
"""

COMMAND_CATALOG = _CATALOG + """
, b AS (SELECT course_pos, assignment_pos, unnest(a.run) AS blk FROM asg),
c AS (SELECT course_pos, assignment_pos, unnest(blk.commands) AS command FROM b)
SELECT command, count(DISTINCT (course_pos, assignment_pos)) AS n_assignments,
       count(*) AS n_occurrences
FROM c WHERE command IS NOT NULL GROUP BY command
"""

COURSE_ID_DUPLICATES = _CATALOG + """
SELECT id AS course_id, count(*) AS n_courses, min(course_pos) AS first_pos,
       list(course_pos ORDER BY course_pos) AS positions
FROM valid GROUP BY id HAVING count(*) > 1
"""

ASSIGNMENT_ID_DUPLICATES = _CATALOG + """
SELECT course_pos, a.id AS assignment_id, count(*) AS n_assignments,
       min(assignment_pos) AS first_pos, list(assignment_pos ORDER BY assignment_pos) AS positions
FROM asg GROUP BY course_pos, a.id HAVING count(*) > 1
"""

INTERACTIONS_CLEAN = """
SELECT DISTINCT session_id, seq, action, arg, event_time, received_at,
       action IN ('select_course', 'search', 'select_assignment') AS known
FROM interactions
"""

COURSE_SELECTION_COUNTS = _CATALOG + """
, clicks AS (SELECT DISTINCT session_id, seq, arg FROM interactions
             WHERE action = 'select_course' AND arg IS NOT NULL),
lookup AS (SELECT id, min(course_pos) AS pos FROM valid GROUP BY id),
landed AS (
  SELECT coalesce(l.pos, (SELECT min(course_pos) FROM valid)) AS course_pos,
         l.pos IS NULL AS fallback
  FROM clicks c LEFT JOIN lookup l ON l.id = c.arg
)
SELECT v.course_pos, count(l.course_pos) AS n_selects,
       count(l.course_pos) FILTER (WHERE l.fallback) AS n_fallback
FROM valid v LEFT JOIN landed l ON l.course_pos = v.course_pos
GROUP BY v.course_pos
"""

LATE_ARRIVALS = """
WITH d AS (SELECT DISTINCT session_id, seq, received_at FROM interactions)
SELECT a.session_id, a.seq, a.received_at, count(*) AS n_overtaking
FROM d a JOIN d b ON a.session_id = b.session_id AND b.seq > a.seq
                 AND b.received_at < a.received_at
GROUP BY a.session_id, a.seq, a.received_at
"""

# Names compare byte by byte, which is the order of code points.
CATALOG_FROM_FOLDER = """
WITH files AS (
  SELECT path, string_split(path, '/') AS parts FROM file_blobs
),
folders AS (
  SELECT parts[1] AS course, parts[2] AS folder,
         list({'label': parts[-1], 'path': path} ORDER BY path) AS files
  FROM files WHERE len(parts) >= 3 GROUP BY ALL
)
SELECT dense_rank() OVER (ORDER BY course) - 1 AS course_pos, course AS course_id,
       CASE WHEN contains(course, '_') THEN string_split(course, '_')[1] ELSE course END AS code,
       CASE WHEN contains(course, '_') THEN course[instr(course, '_') + 1:] ELSE course END AS name,
       row_number() OVER (PARTITION BY course ORDER BY folder) - 1 AS assignment_pos,
       folder AS assignment_id, files
FROM folders
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "urgent_assignments": URGENT_ASSIGNMENTS,
    "search_assignments": SEARCH_ASSIGNMENTS,
    "catalog_load_parquet": CATALOG_LOAD_PARQUET,
    "catalog_rejects": CATALOG_REJECTS,
    "catalog_totals": CATALOG_TOTALS,
    "assignments_per_course": ASSIGNMENTS_PER_COURSE,
    "empty_courses": EMPTY_COURSES,
    "course_cards": COURSE_CARDS,
    "default_selection": DEFAULT_SELECTION,
    "resolve_accents": RESOLVE_ACCENTS,
    "page_load_summary": PAGE_LOAD_SUMMARY,
    "flatten_assignments": FLATTEN_ASSIGNMENTS,
    "flatten_course_tags": FLATTEN_COURSE_TAGS,
    "flatten_assignment_tags": FLATTEN_ASSIGNMENT_TAGS,
    "flatten_run_commands": FLATTEN_RUN_COMMANDS,
    "assignment_details": ASSIGNMENT_DETAILS,
    "file_manifest": FILE_MANIFEST,
    "menu_status": MENU_STATUS,
    "filtered_menu": FILTERED_MENU,
    "resolve_course": RESOLVE_COURSE,
    "resolve_assignment": RESOLVE_ASSIGNMENT,
    "classify_paths": CLASSIFY_PATHS,
    "encode_links": ENCODE_LINKS,
    "link_export": LINK_EXPORT,
    "extension_breakdown": EXTENSION_BREAKDOWN,
    "resolve_previews": RESOLVE_PREVIEWS,
    "failed_previews": FAILED_PREVIEWS,
    "preview_status_by_course": PREVIEW_STATUS_BY_COURSE,
    "file_link_check": FILE_LINK_CHECK,
    "orphan_contents": ORPHAN_CONTENTS,
    "course_tag_counts": COURSE_TAG_COUNTS,
    "assignment_tag_counts": ASSIGNMENT_TAG_COUNTS,
    "command_catalog": COMMAND_CATALOG,
    "course_id_duplicates": COURSE_ID_DUPLICATES,
    "assignment_id_duplicates": ASSIGNMENT_ID_DUPLICATES,
    "interactions_clean": INTERACTIONS_CLEAN,
    "course_selection_counts": COURSE_SELECTION_COUNTS,
    "late_arrivals": LATE_ARRIVALS,
    "catalog_from_folder": CATALOG_FROM_FOLDER,
}
