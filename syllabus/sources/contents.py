"""Linked files: decoding raw bytes into the text a browser shows.

The decoding follows the WHATWG UTF-8 decoder: one leading byte-order mark is
dropped and each maximal invalid byte sequence becomes one U+FFFD.  Spark's
``make_valid_utf8`` replaces invalid sequences the same way, so decoding stays
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.schema import FILE_BLOBS_DDL

_BOM_HEX = "EFBBBF"
_REPLACEMENT = "�"


def read_file_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of ``(path, content, size_bytes, modified_at)`` rows."""
    return spark.read.schema(FILE_BLOBS_DDL).parquet(path)


def has_bom(content: Column) -> Column:
    """The bytes start with the UTF-8 byte-order mark."""
    return F.hex(F.substring(content, 1, 3)) == F.lit(_BOM_HEX)


def _body(content: Column) -> Column:
    """Bytes after one leading byte-order mark."""
    return F.when(has_bom(content), F.substring(content, 4, 2147483647)).otherwise(content)


def decode_text(content: Column) -> Column:
    """Text of a file body: BOM dropped, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_body(content).cast("string"))


def _count(haystack: Column, needle: str) -> Column:
    return ((F.length(haystack) - F.length(F.replace(haystack, F.lit(needle), F.lit(""))))
            / F.lit(len(needle))).cast("bigint")


def contents_table(blobs: DataFrame) -> DataFrame:
    """One row per file: its path as stored and the decoded text."""
    return blobs.select("path", decode_text(F.col("content")).alias("text"))


def decode_report(blobs: DataFrame) -> DataFrame:
    """Per file: empty, byte-order mark, valid UTF-8, and replacements made.

    Replacements are the U+FFFD characters in the decoded text minus those the
    file already held as the valid sequence EF BF BD.  That sequence is counted
    on the hex dump with a separator after every byte, so a match can only
    start on a byte boundary.
    """
    content = F.col("content")
    text = decode_text(content)
    spaced_hex = F.regexp_replace(F.hex(_body(content)), "(..)", "$1 ")
    return blobs.select(
        "path", "size_bytes",
        (F.length(content) == 0).alias("is_empty"),
        F.coalesce(has_bom(content), F.lit(False)).alias("has_bom"),
        F.is_valid_utf8(content.cast("string")).alias("is_valid_utf8"),
        (_count(text, _REPLACEMENT) - _count(spaced_hex, "EF BF BD ")).alias("n_replaced"))


def load_contents(blobs: DataFrame, output_path: str) -> DataFrame:
    """Write the contents table keyed by path and return it read back."""
    contents_table(blobs).write.mode("overwrite").parquet(output_path)
    return blobs.sparkSession.read.parquet(output_path)
