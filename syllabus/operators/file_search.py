"""Finding many search texts inside many files.

An index of short character sequences (grams) tells which files can hold which
terms: a file that holds a term holds all of its grams, so each term only meets the
files with its rarest one.  A file then takes its candidates in batches of bounded
size and finds all terms of a batch in one pass over its text, however many there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabus.functions.links import preview_type
from syllabus.operators.previews import link_occurrences
from syllabus.schema import SEARCH
from syllabus.session import materialize

# Longest gram of the index.
GRAM = 3
# Terms that one pass over a text looks for, about.
BATCH_TERMS = 20_000
# Bits of one character in a gram's number.
_CHARACTER = 21

# Lets the functions below run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grams(text: str, length: int) -> np.ndarray:
    """The different sequences of ``length`` characters in a text, each as one number."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    size = max(0, len(points) - length + 1)
    codes = np.zeros(size, np.int64)
    for i in range(length):
        codes |= points[i:i + size] << (_CHARACTER * (GRAM - 1 - i))
    return np.unique(codes)


def _file_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every file's grams of all lengths."""
    for batch in batches:
        for path, text in zip(batch.column("path"), batch.column("text").to_pylist()):
            codes = np.concatenate([grams(text, n + 1) for n in range(GRAM)])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(path, len(codes)), pa.array(codes)], ["path", "gram"])


def _term_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every term's grams of the greatest length that it has."""
    for batch in batches:
        terms = batch.column("needle").to_pylist()
        codes = [grams(t, min(GRAM, len(t))) for t in terms]
        rows = np.repeat(np.arange(len(terms)), [len(c) for c in codes])
        yield pa.RecordBatch.from_arrays(
            [batch.column("needle").take(pa.array(rows)),
             pa.array(np.concatenate([np.zeros(0, np.int64), *codes]))], ["needle", "gram"])


def _find_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each row that its text holds."""
    for batch in batches:
        for path, text, terms in zip(batch.column("path"), batch.column("text").to_pylist(),
                                     batch.column("needles").to_pylist()):
            automaton = ahocorasick.Automaton()
            for term in terms:
                automaton.add_word(term, term)
            automaton.make_automaton()
            found = sorted({term for _, term in automaton.iter(text)})
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(path, len(found)), pa.array(found, pa.string())], ["path", "needle"])


def find_in_files(texts: DataFrame, needles: DataFrame, batch_terms: int = BATCH_TERMS) -> DataFrame:
    """All pairs of a file's ``path`` and a ``needle`` that its ``text`` holds literally.

    ``texts`` has one row per path; ``needles`` are different, non-empty texts.  Both
    compare character by character, so the caller lowers them for a search that
    ignores case.
    """
    texts = materialize(texts.filter(F.col("text").isNotNull()).select("path", "text"))
    term_grams = materialize(needles.select("needle").mapInArrow(
        _term_grams, "needle string, gram bigint"))
    index = materialize(texts.mapInArrow(_file_grams, "path string, gram bigint").join(
        term_grams.select("gram").distinct(), "gram", "left_semi"))
    frequency = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_files"))
    # Written, so that Spark sees that it is the smaller side of the join below.
    rarest = materialize(term_grams.join(frequency, "gram", "left").groupBy("needle").agg(
        F.min_by("gram", F.coalesce("_files", F.lit(0))).alias("gram")))
    # Terms are dealt to so many batches that none holds many more than wanted.
    batches = needles.select(F.ceil(F.count(F.lit(1)) / batch_terms)).scalar()
    candidates = rarest.join(index, "gram").groupBy(
        "path", F.pmod(F.xxhash64("needle"), F.greatest(F.lit(1), batches)).alias("_batch")).agg(
        F.collect_list("needle").alias("needles"))
    return texts.join(candidates, "path").select("path", "text", "needles").mapInArrow(
        _find_terms, "path string, needle string")


def unmet_searches_in_files(replay_with_actions: DataFrame, assignments: DataFrame,
                            contents: DataFrame) -> DataFrame:
    """Per search text that left an empty menu: files and assignments that hold it.

    The page's search covers titles, summaries and tags only.  ``n_actions`` counts the
    searches without results, ``n_files`` the text files with the term in their body,
    linked or not, and ``n_assignments`` the assignments that link one of those files.
    Case is ignored.  Terms that no file holds stay, with zeros.
    """
    unmet = materialize(replay_with_actions.filter(
        (F.col("action") == F.lit(SEARCH)) & F.col("arg").isNotNull()
        & (F.col("status") == F.lit("no_results"))).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_actions")))
    texts = contents.filter(preview_type(F.col("path")) == F.lit("code")).select(
        "path", F.lower("text").alias("text"))
    found = materialize(find_in_files(texts, unmet.select(F.lower("term").alias("needle")).distinct()))
    files = found.groupBy("needle").agg(F.count(F.lit(1)).alias("_files"))
    links = link_occurrences(assignments).select("path", "course_pos", "assignment_pos").distinct()
    # Pairs repeat their values, so their file is far smaller than they are.  By its size
    # Spark would broadcast them, so the join is merged.
    linked = found.hint("merge").join(links, "path").groupBy("needle").agg(
        F.countDistinct("course_pos", "assignment_pos").alias("_assignments"))
    counts = files.join(linked, "needle", "left")
    return unmet.join(counts, F.lower("term") == F.col("needle"), "left").select(
        "term", "n_actions", F.coalesce("_files", F.lit(0)).alias("n_files"),
        F.coalesce("_assignments", F.lit(0)).alias("n_assignments"))
