"""Language of a text from its bytes, by a small convolutional network.

A window of fixed length becomes a row of byte vectors.  Filters of several widths slide
over it, each keeps its highest response, and a softmax turns these into languages.  The
network learns in numpy on a bounded sample of labelled texts; whole texts are then cut into
windows, which many rows share in one matrix product, and a text's windows vote by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus.llm.words import blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
DEPTH = 8  # numbers in a byte's vector
TOGETHER = 64  # windows in one product
UNKNOWN = "und"


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows of each text, filled up with zeros; their texts and lengths."""
    count = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(count)), count)
    start = bounds[text] + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * WINDOW
    size = np.minimum(bounds[text + 1] - start, WINDOW)
    place = np.arange(WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    return np.where(place < size[:, None], padded[start[:, None] + place], 0), text, size


@dataclass
class ByteNetwork:
    """Byte vectors, filters (one column each, zeros beyond their width) and the last layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    shift: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 1) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        number = FILTERS * len(WIDTHS)
        normal = lambda *shape: draw.standard_normal(shape).astype(np.float32)
        return cls(languages, normal(256, DEPTH) * 0.5,
                   normal(max(WIDTHS) * DEPTH, number) * cls.reach() * 0.3,
                   np.zeros(number, np.float32), normal(number, len(languages)) * 0.1,
                   np.zeros(len(languages), np.float32))

    @staticmethod
    def reach() -> np.ndarray:
        """Which numbers of the widest stretch each filter sees."""
        width = np.repeat(WIDTHS, FILTERS) * DEPTH
        return (np.arange(max(WIDTHS) * DEPTH)[:, None] < width).astype(np.float32)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of the windows."""
        reach = max(WIDTHS)
        vectors = self.vectors[np.pad(windows, ((0, 0), (0, reach - 1)))].reshape(len(windows), -1)
        stretches = np.lib.stride_tricks.sliding_window_view(
            vectors, reach * DEPTH, axis=1)[:, ::DEPTH].reshape(-1, reach * DEPTH)
        return (stretches @ self.filters).reshape(*windows.shape, -1)

    def log_shares(self, highest: np.ndarray) -> np.ndarray:
        """Logarithm of each language's share, from the filters' highest responses."""
        logits = np.maximum(highest + self.bias, 0) @ self.output + self.shift
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's share of every language; equal shares for an empty text."""
        out = np.zeros((len(column), len(self.languages)))
        for lo, hi, data, bounds in blocks(column):
            windows, text, size = _windows(data, bounds)
            votes = np.concatenate([np.zeros((0, len(self.languages))), *[
                self.log_shares(self.responses(windows[i:i + TOGETHER]).max(1))
                for i in range(0, len(windows), TOGETHER)]]) * size[:, None]
            total = np.stack([np.bincount(text, v, hi - lo) for v in votes.T], axis=1)
            out[lo:hi] = total / np.maximum(1, np.diff(bounds))[:, None]
        shares = np.exp(out - out.max(1, keepdims=True))
        return shares / shares.sum(1, keepdims=True)


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slope of the mean error for each of the network's arrays."""
    response = net.responses(windows)
    place = response.argmax(1)
    highest = np.take_along_axis(response, place[:, None], 1)[:, 0]
    active = np.maximum(highest + net.bias, 0)
    error = np.exp(net.log_shares(highest))
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.output.T) * (active > 0)
    # Only the stretch with the highest response of a filter moves that filter.
    reach = np.arange(max(WIDTHS))
    seen = np.take_along_axis(np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))[:, None],
                              (place[:, :, None] + reach), 2)
    stretch = net.vectors[seen].reshape(*place.shape, -1)
    filters = np.einsum("nf,nfd->df", back, stretch) * net.reach()
    moved = (back[:, :, None] * net.filters.T).reshape(-1, DEPTH)
    vectors = np.stack([np.bincount(seen.ravel(), x, 256) for x in moved.T], axis=1)
    return [vectors, filters, back.sum(0), active.T @ error, error.sum(0)]


def fit(texts: list[str], labels: list[str], steps: int = 700, batch: int = 64,
        rate: float = 0.01) -> ByteNetwork:
    """Learns from texts of one window at most; half of them are shown in part only."""
    languages = sorted(set(labels))
    net, draw = ByteNetwork.start(languages), np.random.default_rng(2)
    if not languages:
        return net
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts):
        data = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        row[:len(data)] = data
    size = np.maximum(1, (windows > 0).sum(1))
    codes = np.searchsorted(languages, labels)
    # Every language is drawn equally often.
    chance = 1 / np.bincount(codes)[codes]
    chance /= chance.sum()
    arrays = [net.vectors, net.filters, net.bias, net.output, net.shift]
    mean, square = [[np.zeros_like(x) for x in arrays] for _ in range(2)]
    for step in range(1, steps + 1):
        rows = draw.choice(len(texts), batch, p=chance)
        shown = np.where(draw.random(batch) < 0.5, WINDOW, draw.integers(12, WINDOW, batch))
        part = windows[rows] * (np.arange(WINDOW) < np.minimum(shown, size[rows])[:, None])
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for x, slope, m, s in zip(arrays, _gradients(net, part, codes[rows]), mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            x -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, each: int = 2000, most_languages: int = 200) -> ByteNetwork:
    """Fits the network on about ``each`` texts of every value of ``lang``.

    Only the ``most_languages`` commonest values are learned; NULL is no value.  The driver
    gets one window from anywhere in each text picked, so its part is bounded.
    """
    known = docs.filter(F.col("lang").isNotNull() & has_letter("text")).select("lang", "text")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    shares = {r["lang"]: min(1.0, each / r["count"]) for r in sizes.collect()}
    if not shares:
        return fit([], [])
    start = F.floor(F.rand(2) * F.greatest(F.lit(1), F.length("text") - WINDOW + 2)).cast("int")
    rows = known.sampleBy("lang", shares, seed=1).select(
        "lang", F.substring("text", start, F.lit(WINDOW)).alias("part")).collect()
    return fit([r["part"] for r in rows], [r["lang"] for r in rows])


def has_letter(text: Column | str) -> Column:
    """Whether a text has a letter of any script; NULL has none."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def detect_language(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of the whole ``text``, and its ``score``.

    The score is the language's share, from 0 to 1.  NULL and texts without a letter are
    ``und`` with score 0, as is everything if the network knows no language.  Columns of
    these names are replaced; each row is judged alone.
    """
    @F.arrow_udf("lang_pred string, score double")
    def judge(text: pa.Array) -> pa.Array:
        shares = net.score(text)
        best = shares.argmax(1)
        return pa.StructArray.from_arrays(
            [pa.array(net.languages).take(pa.array(best)), pa.array(shares.max(1))],
            ["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = F.when(has_letter("text"), judge("text")).otherwise(unknown) if net.languages else unknown
    return docs.select(*kept, found.alias("judged")).select(*kept, "judged.*")
