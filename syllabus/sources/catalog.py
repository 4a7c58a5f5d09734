"""Loading, validating and exporting the nested course catalog.

A course is valid when ``course_pos``, ``id``, ``code``, ``name``, ``summary``
and ``assignments`` are present, every assignment has an ``id`` and a
``title``, and every preview that is present has a ``path``.  Valid courses are
kept exactly as stored; the others go to a quarantine that names every missing
field.  Every other operator works on valid courses only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.schema import CATALOG_DDL, CATALOG_SCHEMA, COURSE_JSON_DDL
from syllabus.session import materialize

# Required fields in the order a quarantine row lists them.
REQUIRED_FIELDS = ["id", "code", "name", "summary", "assignments",
                   "assignment.id", "assignment.title", "preview.path"]


def _missing_checks() -> list[tuple[str, Column]]:
    """Name and "is missing" test of each required field.

    The nested tests read extracted field arrays (``assignments.id``, ...)
    rather than whole assignment structs, so Parquet scans read only those
    leaves.  A NULL assignment element has NULL in every extracted array.
    """
    def any_null(values: Column) -> Column:
        return F.coalesce(F.exists(values, lambda x: x.isNull()), F.lit(False))

    previews = F.col("assignments.preview")
    return [
        ("id", F.col("id").isNull()),
        ("code", F.col("code").isNull()),
        ("name", F.col("name").isNull()),
        ("summary", F.col("summary").isNull()),
        ("assignments", F.col("assignments").isNull()),
        ("assignment.id", any_null(F.col("assignments.id"))),
        ("assignment.title", any_null(F.col("assignments.title"))),
        ("preview.path", F.coalesce(
            F.exists(previews, lambda p: p.isNotNull() & p["path"].isNull()), F.lit(False))),
    ]


def missing_fields(course_pos_required: bool = False) -> Column:
    """Array of the required fields a course lacks, in the fixed order."""
    checks = _missing_checks()
    if course_pos_required:
        checks = [("course_pos", F.col("course_pos").isNull())] + checks
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def is_valid_course() -> Column:
    """Row predicate: the course has every required field."""
    cond = F.col("course_pos").isNotNull()
    for _, missing in _missing_checks():
        cond = cond & ~missing
    return cond


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet catalog with the fixed schema (extra columns are ignored)."""
    return spark.read.schema(CATALOG_DDL).parquet(path)


def valid_courses(catalog: DataFrame) -> DataFrame:
    """Courses that pass validation, unchanged."""
    return catalog.filter(is_valid_course())


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Quarantine rows: ``course_pos`` and the required fields each one lacks."""
    return (catalog.filter(~is_valid_course())
            .select("course_pos", missing_fields().alias("missing")))


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """One row per course with its scalar fields, size and ordered ids."""
    return catalog.select(
        "course_pos", "id", "code", "name", "summary", "accent", "tags",
        F.size(F.col("assignments.id")).cast("bigint").alias("n_assignments"),
        F.col("assignments.id").alias("assignment_ids"),
    )


def load_catalog(spark: SparkSession, input_path: str, output_path: str,
                 rejects_path: str) -> DataFrame:
    """Validate a Parquet catalog, write valid courses and the quarantine.

    Returns the summary of the written catalog, read back from ``output_path``.
    """
    catalog = read_catalog(spark, input_path)
    valid_courses(catalog).write.mode("overwrite").parquet(output_path)
    catalog_rejects(catalog).write.mode("overwrite").parquet(rejects_path)
    return catalog_summary(spark.read.schema(CATALOG_DDL).parquet(output_path))


# --- JSON lines -----------------------------------------------------------

def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null_or(v: Column, *kinds: str) -> Column:
    """The variant is absent, JSON null, or of one of the given type names."""
    k = _kind(v)
    return v.isNull() | k.isin("VOID", *kinds)


def _is_string(v: Column) -> Column:
    return _is_null_or(v, "STRING")


def _is_int(v: Column) -> Column:
    return _is_null_or(v, "BIGINT", "INT", "SMALLINT", "TINYINT")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _elements(v: Column) -> Column:
    """Array elements of a variant array, or an empty array for absent/null."""
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"),
                      F.array().cast("array<variant>"))


def _is_object(v: Column) -> Column:
    return _kind(v).startswith("OBJECT")


def _is_array_of(v: Column, element_ok) -> Column:
    arr_ok = _kind(v).startswith("ARRAY")
    return _is_null_or(v) | (arr_ok & F.forall(_elements(v), element_ok))


def _string_array_ok(v: Column) -> Column:
    return _is_array_of(v, _is_string)


def _pair_ok(v: Column) -> Column:
    """A ``{label, path}`` object with string leaves, or null."""
    return _is_null_or(v) | (_is_object(v) & _is_string(_field(v, "label"))
                             & _is_string(_field(v, "path")))


def _run_block_ok(v: Column) -> Column:
    return _is_null_or(v) | (_is_object(v) & _is_string(_field(v, "label"))
                             & _string_array_ok(_field(v, "commands")))


def _assignment_ok(v: Column) -> Column:
    strings = [_is_string(_field(v, k)) for k in ("id", "title", "date", "summary")]
    cond = _is_null_or(v) | (
        _is_object(v)
        & _string_array_ok(_field(v, "tags"))
        & _pair_ok(_field(v, "preview"))
        & _is_array_of(_field(v, "run"), _run_block_ok)
        & _is_array_of(_field(v, "files"), _pair_ok)
    )
    for s in strings:
        cond = cond & (_is_null_or(v) | s)
    return cond


def json_types_ok(v: Column) -> Column:
    """True when a parsed line is an object whose known keys have schema types.

    Unknown keys are ignored; JSON null is allowed anywhere.  A number where a
    string is expected (``"code": 7``) or a string where an integer is expected
    fails the line.
    """
    cond = _is_object(v) & _is_int(_field(v, "course_pos"))
    for name in ("id", "code", "name", "summary", "accent"):
        cond = cond & _is_string(_field(v, name))
    cond = cond & _string_array_ok(_field(v, "tags"))
    cond = cond & _is_array_of(_field(v, "assignments"), _assignment_ok)
    return F.coalesce(cond, F.lit(False))


def is_one_value(line: Column) -> Column:
    """Whether a text is one complete JSON value with nothing after it.

    The parser stops at the end of the first value.  Text behind it breaks the line when
    it stands inside an array, or else inside an object.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))),
                              "$", "array<variant>")
    fields = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))),
                               "$", "map<string,variant>")
    return F.coalesce((F.size(items) == 1) & (F.size(fields) == 1), F.lit(False))


def parse_course_lines(lines: DataFrame) -> DataFrame:
    """Parse and check every line; adds ``ok`` and the typed ``course`` struct.

    A line is a candidate when it parses as one JSON value, is an object whose
    known keys have the schema's types, and describes a valid course.  Parsing
    uses ``try_parse_json`` (truncated text gives NULL) for the type checks and
    ``from_json`` with the fixed schema for the typed values.
    """
    parsed = lines.select(
        "line_no", "line",
        F.try_parse_json("line").alias("_v"),
    )
    typed = parsed.select(
        "line_no", "line",
        (json_types_ok(F.col("_v")) & is_one_value(F.col("line"))).alias("_types_ok"),
        F.from_json("line", CATALOG_SCHEMA, {"mode": "PERMISSIVE"}).alias("course"),
    )
    course_ok = F.col("_types_ok") & F.col("course").isNotNull()
    with_course = typed.select("line_no", "line", course_ok.alias("_typed"), "course")
    # Validity of the typed course, evaluated on its fields.
    c = with_course.select("line_no", "line", "_typed", "course.*")
    return c.select(
        "line_no", "line",
        F.coalesce(F.col("_typed") & is_valid_course(), F.lit(False)).alias("_candidate"),
        F.struct(*[F.col(f.name) for f in CATALOG_SCHEMA.fields]).alias("course"),
    )


def split_course_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted courses and rejected lines of a JSON-lines export.

    Candidates that share a ``course_pos`` are all rejected, since the position
    is the catalog's key.  The shared-position check is one aggregation on
    ``course_pos``; each position normally holds one line, so it does not skew.
    """
    # Parsed once: the accepted catalog, the quarantine and the position check
    # all read these rows.
    parsed = materialize(parse_course_lines(lines))
    candidates = parsed.filter("_candidate")
    repeated = (candidates.groupBy(F.col("course.course_pos").alias("_pos"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1"))
    checked = parsed.join(
        repeated, F.col("_candidate") & (F.col("course.course_pos") == F.col("_pos")), "left")
    accepted_flag = F.col("_candidate") & F.col("_pos").isNull()
    checked = checked.withColumn("_accepted", accepted_flag)
    accepted = checked.filter("_accepted").select("course.*")
    rejected = checked.filter(~F.col("_accepted")).select("line_no", "line")
    return accepted, rejected


def read_course_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the line table of a JSON export stored as Parquet."""
    return spark.read.schema(COURSE_JSON_DDL).parquet(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON-lines text files into ``(line_no, line)`` rows.

    Line numbers come from each file's name and offset order, so they are
    stable across reruns.
    """
    text = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.col("value").alias("line"))
    return text.select(
        F.xxhash64("_file", "line").alias("line_no"), "line")


def load_catalog_json(lines: DataFrame, output_path: str, rejects_path: str) -> DataFrame:
    """Validate a JSON-lines export; write the accepted catalog and quarantine."""
    spark = lines.sparkSession
    accepted, rejected = split_course_lines(lines)
    accepted.write.mode("overwrite").parquet(output_path)
    rejected.write.mode("overwrite").parquet(rejects_path)
    return catalog_summary(spark.read.schema(CATALOG_DDL).parquet(output_path))


def export_catalog_json(catalog: DataFrame, output_path: str) -> None:
    """Write courses as JSON lines with every field, nulls included.

    ``ignoreNullFields`` is off so absent values are written as JSON null and
    load back unchanged; non-ASCII text is written as is.
    """
    (catalog.select(*[F.col(f.name) for f in CATALOG_SCHEMA.fields])
     .write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .json(output_path))


def read_valid_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Valid courses of a catalog stored as Parquet or as JSON-lines files.

    ``fmt`` is ``"parquet"`` (a table with the catalog schema) or ``"json"``
    (text files with one course object per line, checked as strictly as the
    JSON-lines loader checks them).
    """
    if fmt == "parquet":
        return valid_courses(read_catalog(spark, path))
    if fmt == "json":
        accepted, _ = split_course_lines(read_json_lines(spark, path))
        return accepted
    raise ValueError(f"unknown catalog format: {fmt!r}")
