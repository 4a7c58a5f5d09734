"""Quality scores of texts from an additive model with pairwise interactions.

The model is a sum of lookup tables, one for each feature of a text and one for each
of a few pairs of features.  Cyclic boosting learns them: each step fits a shallow tree
to one feature's (or pair's) bins and adds a small part of it to that table.  A score
then takes one lookup and one addition for each table.

Features describe the form of a text only (word lengths, letters, symbols, repetition),
so scores depend on nothing but the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus.llm.words import PUNCTUATION, Spans, WORD_BASE, Words, blocks, totals

FEATURES = ("words", "word_bytes", "upper", "digits", "punctuation", "symbols", "lines",
            "beyond_ascii", "distinct_words", "distinct_phrases", "distinct_lines",
            "word_ends")
PHRASE_WORDS = 4


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(characters)] = 1
    return table


UPPER, DIGITS = _members(bytes(range(65, 91))), _members(b"0123456789")
MARKS, SYMBOLS = _members(PUNCTUATION), _members(b"#$%&*+/<=>@\\^_`{|}~")
BEYOND = _members(bytes(range(128, 256)))


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes in each row, over the number of hashes."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    found = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    return (found + 1) / (np.bincount(row, minlength=rows) + 1)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; NULL counts as an empty text."""
    out = np.zeros((len(column), len(FEATURES)), np.float32)
    for lo, hi, data, bounds in blocks(column):
        words, n = Words(data, bounds), hi - lo
        size, count = np.diff(bounds) + 1, words.counts + 1
        hashes, row = words.hashes(), words.rows()
        phrases = Spans(hashes, WORD_BASE).windows(PHRASE_WORDS)
        inside = words.within(PHRASE_WORDS)
        lines = Words(data, bounds, b"\n")
        last = words.data[words.end - 1] if len(words.end) else np.zeros(0, np.uint8)
        out[lo:hi] = np.column_stack([
            np.log1p(words.counts), np.bincount(row, words.end - words.start, n) / count,
            *[totals(table[data], bounds) / size
              for table in (UPPER, DIGITS, MARKS, SYMBOLS)],
            lines.counts / count, totals(BEYOND[data], bounds) / size,
            _distinct(hashes, row, n), _distinct(phrases[inside], row[:len(phrases)][inside], n),
            _distinct(lines.hashes(), lines.rows(), n),
            np.bincount(row, MARKS[last], n) / count])
    return out


@dataclass
class AdditiveModel:
    """Lookup tables by feature bin; ``cuts`` are each feature's bin borders."""

    cuts: list[np.ndarray]
    base: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, features[:, i], "right")
                                for i, c in enumerate(self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        codes, total = self.bins(features), np.full(len(features), self.base)
        for key, table in self.tables.items():
            total += table[tuple(codes[:, i] for i in key)]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values by bin of the tree that cuts a row of bins in two, ``depth`` times."""
    out = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g * _leaf(g, w) + (gradient.sum() - g) * _leaf(gradient.sum() - g, weight.sum() - w)
        cut = int(np.argmax(gain)) + 1
        out[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
        out[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best pair of cuts, one on each axis of a grid of bins."""
    def corners(x):
        s = x.cumsum(0).cumsum(1)
        a, right, below = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return np.stack([a, right - a, below - a, s[-1, -1] - right - below + a])

    out = np.zeros(gradient.shape)
    if min(gradient.shape) < 2:
        return 0.0, out
    g, w = corners(gradient), corners(weight)
    gain = (g * _leaf(g, w)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = _leaf(g[:, i, j], w[:, i, j])
    out[:i + 1, :j + 1], out[:i + 1, j + 1:] = values[0], values[1]
    out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values[2], values[3]
    return float(gain[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.15,
        bins: int = 32, pairs: int = 6) -> AdditiveModel:
    """Learns the tables; without rows of both labels every score is the labels' share."""
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(x, steps)) if len(x) else np.zeros(0) for x in features.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    codes, margin = model.bins(features), np.full(len(labels), model.base)
    sizes = [len(c) + 1 for c in cuts]

    def sums(key):
        p = 1 / (1 + np.exp(-margin))
        shape = [sizes[i] for i in key]
        flat = np.ravel_multi_index([codes[:, i] for i in key], shape)
        return flat, [np.bincount(flat, x, int(np.prod(shape))).reshape(shape)
                      for x in (labels - p, p * (1 - p))]

    def boost(keys, shape_of):
        for key in keys:
            model.tables[key] = np.zeros([sizes[i] for i in key])
        for _ in range(rounds):
            for key in keys:
                flat, (g, w) = sums(key)
                step = rate * np.clip(shape_of(g, w), -4, 4)
                model.tables[key] += step
                margin[:] += step.ravel()[flat]

    boost([(i,) for i in range(len(cuts))], lambda g, w: _tree(g, w, 2))
    gains = {key: _quadrants(*sums(key)[1])[0] for key in combinations(range(len(cuts)), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs], lambda g, w: _quadrants(g, w)[1])
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 60_000) -> AdditiveModel:
    """Fits the model on labelled documents.

    ``labels`` has columns ``doc_id`` and ``label`` (0 or 1; other rows are ignored).  At
    most about ``max_rows`` labelled documents are used, picked by a hash of their id,
    so the driver holds a bounded table of numbers and no text.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter(
        "doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    keep = min(1.0, max_rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(keep * (1 << 20)))

    def features_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float32()))],
                ["doc_id", "label", "features"])

    # The picked rows are bounded by max_rows, so they can be sent to every task.  However
    # many documents share an id, one of them comes back.
    rows: pd.DataFrame = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                          .select("doc_id", "text", "label")
                          .mapInArrow(features_of, "doc_id bigint, label int, features array<float>")
                          .groupBy("doc_id", "label").agg(F.max("features").alias("features"))
                          .toPandas().sort_values("doc_id"))
    features = np.array(rows["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(float))


def scorer(model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function that scores texts between 0 (poor) and 1 (good)."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(text)))

    return score
