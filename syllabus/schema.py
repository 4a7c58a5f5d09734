"""Fixed schemas of the catalog and of the tables derived from it."""

from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

# One assignment of a course, as stored in the nested catalog.
ASSIGNMENT_DDL = (
    "struct<id:string,title:string,date:string,summary:string,"
    "tags:array<string>,"
    "preview:struct<label:string,path:string>,"
    "run:array<struct<label:string,commands:array<string>>>,"
    "files:array<struct<label:string,path:string>>>"
)

# One course: the row type of the catalog.
CATALOG_DDL = (
    "course_pos bigint, id string, code string, name string, summary string, "
    f"accent string, tags array<string>, assignments array<{ASSIGNMENT_DDL}>"
)

_LINK = StructType([StructField("label", StringType()), StructField("path", StringType())])
_STRINGS = ArrayType(StringType())
ASSIGNMENT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("date", StringType()),
    StructField("summary", StringType()),
    StructField("tags", _STRINGS),
    StructField("preview", _LINK),
    StructField("run", ArrayType(StructType([
        StructField("label", StringType()), StructField("commands", _STRINGS)]))),
    StructField("files", ArrayType(_LINK)),
])
CATALOG_SCHEMA = StructType([
    StructField("course_pos", LongType()),
    StructField("id", StringType()),
    StructField("code", StringType()),
    StructField("name", StringType()),
    StructField("summary", StringType()),
    StructField("accent", StringType()),
    StructField("tags", _STRINGS),
    StructField("assignments", ArrayType(ASSIGNMENT_SCHEMA)),
])

# The raw export: one JSON text per line.
COURSE_JSON_DDL = "line_no bigint, line string"

# Linked files as listed from the catalog's folder.
FILE_BLOBS_DDL = "path string, content binary, size_bytes bigint, modified_at timestamp"

# Browsing actions, one row per delivered action.
INTERACTIONS_DDL = (
    "session_id bigint, seq bigint, action string, arg string, "
    "event_time timestamp, received_at timestamp"
)

# Per-action selection state produced by a replay.
REPLAY_DDL = (
    "session_id bigint, seq bigint, course_pos bigint, course_id string, "
    "term string, selected_id string, visible_id string, status string"
)

# Actions the page reacts to; every other spelling is ignored.
SELECT_COURSE = "select_course"
SEARCH = "search"
SELECT_ASSIGNMENT = "select_assignment"
KNOWN_ACTIONS = [SELECT_COURSE, SEARCH, SELECT_ASSIGNMENT]

# Leaves the page as it is: copying one of the shown assignment's commands.
COPY_COMMAND = "copy_command"
