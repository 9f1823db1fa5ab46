"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is a few shape features of the line
itself and of the lines before and after it; neighbouring labels are tied by
transition weights. Forward and backward passes give each line's probability
of being good, and a document's quality is their mean, weighted by length.

With two labels a message needs one number, the log-odds, and a chain's
messages are computed for all documents of a batch side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import WHITESPACE, WORD_BYTES, Texts, expand_texts, fold, map_texts, row_sums, sample_rows, span_hashes

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(x) for x in ".,;:'\"?-"]] = True
_SIGNS = ~(WORD_BYTES | WHITESPACE | _STOPS)

# Share of upper-case letters, of signs and of digits among the bytes, share of
# words equal to the word before, of words without letters, and of words that
# end in a sign, mean word length, and logarithm of the line's length.
FEATURES = 8


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and each text's range of lines.

    An empty text has one empty line.
    """
    data = texts.data
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    # A line break that ends a text opens an empty line there, before the next text's first.
    owned = np.searchsorted(breaks, texts.offsets)
    first = owned[:-1] + np.arange(len(texts))
    bounds = np.append(first, len(line_starts))
    line_ends = np.append(line_starts[1:], len(data))
    has_break = np.ones(len(line_starts), bool)
    has_break[bounds[1:] - 1] = False
    lengths = line_ends - line_starts - has_break

    starts, ends, _ = texts.spans(~WHITESPACE)
    hashes = span_hashes(data, starts, ends)
    repeated = np.zeros(len(starts), bool)
    repeated[1:] = hashes[1:] == hashes[:-1]
    sums = np.zeros((4, len(data) + 1), np.int32)
    for row, kind in enumerate((_UPPER, _SIGNS, WORD_BYTES)):
        np.cumsum(kind[data], out=sums[row, 1:])
    digits = (data >= 0x30) & (data <= 0x39)
    np.cumsum(digits, out=sums[3, 1:])
    wordless = sums[2, ends] == sums[2, starts]
    closed = _SIGNS[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    words = np.searchsorted(starts, np.append(line_starts, len(data)))
    # An empty line shares its start with the next text's first line, so ranges are exact.
    n_words = np.diff(words)
    per_line = row_sums(np.stack([repeated, wordless, closed, ends - starts], 1).astype(np.float32), words)
    out = np.empty((len(line_starts), FEATURES), np.float32)
    stops = line_starts + lengths
    size = np.maximum(lengths, 1)
    for column, row in enumerate((0, 1, 3)):
        out[:, column] = (sums[row, stops] - sums[row, line_starts]) / size
    out[:, 3:7] = per_line / np.maximum(n_words, 1)[:, None]
    out[:, 6] = np.minimum(out[:, 6], 40) / 10
    out[:, 7] = np.log1p(lengths) / 5
    return out, lengths, bounds


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it (zeros at a text's borders), and a constant."""
    size, width = features.shape
    out = np.zeros((size, 3 * width + 1), np.float32)
    out[:, :width] = features
    out[1:, width : 2 * width] = features[:-1]
    out[:-1, 2 * width : 3 * width] = features[1:]
    out[bounds[:-1], width : 2 * width] = 0
    out[bounds[1:] - 1, 2 * width : 3 * width] = 0
    out[:, -1] = 1
    return out


@dataclass
class LineField:
    """Evidence weights of a line and the transition weights ``[label][next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def messages(self, evidence: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds that each line receives from the lines before and from those after it."""
        t = self.transitions
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0)), "left")
        before, after = np.zeros_like(evidence), np.zeros_like(evidence)
        heads, tails = bounds[:-1][order], bounds[1:][order] - 1
        for step, count in enumerate(active, 1):
            at = heads[:count] + step
            odds = before[at - 1] + evidence[at - 1]
            before[at] = np.logaddexp(t[1, 1] + odds, t[0, 1]) - np.logaddexp(t[1, 0] + odds, t[0, 0])
            at = tails[:count] - step
            odds = after[at + 1] + evidence[at + 1]
            after[at] = np.logaddexp(t[1, 1] + odds, t[1, 0]) - np.logaddexp(t[0, 1] + odds, t[0, 0])
        return before, after

    def line_probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each line being good, given all lines of its text."""
        evidence = with_neighbours(features, bounds) @ self.weights
        before, after = self.messages(evidence, bounds)
        return _sigmoid(before + evidence + after)

    def score(self, texts: Texts) -> np.ndarray:
        """Length-weighted mean of the line probabilities; an empty line weighs one byte."""
        features, lengths, bounds = line_features(texts)
        weight = np.maximum(lengths, 1)
        good = self.line_probabilities(features, bounds)
        return np.clip(row_sums(good * weight, bounds) / row_sums(weight, bounds), 0, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = 150, decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of the line labels ``good`` with Adam."""
    x = with_neighbours(features, bounds)
    inner = np.ones(len(x), bool)
    inner[bounds[1:] - 1] = False
    left = np.flatnonzero(inner)
    texts = len(bounds) - 1
    known = np.zeros((2, 2))
    np.add.at(known, (good[left], good[left + 1]), 1)
    values = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        field = LineField(values[:-4], values[-4:].reshape(2, 2))
        evidence = x @ field.weights
        before, after = field.messages(evidence, bounds)
        gradient = np.empty_like(values)
        gradient[:-4] = x.T @ (_sigmoid(before + evidence + after) - good)
        # Joint probabilities of the labels of neighbouring lines.
        odds_left, odds_right = (before + evidence)[left], (after + evidence)[left + 1]
        joint = np.stack([field.transitions[a, b] + a * odds_left + b * odds_right for a in (0, 1) for b in (0, 1)])
        joint = np.exp(joint - joint.max(0, initial=-np.inf, keepdims=True))
        gradient[-4:] = (joint / joint.sum(0)).sum(1) - known.ravel()
        gradient = gradient / texts + decay * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:-4], values[-4:].reshape(2, 2))


def fit_line_field(training: DataFrame, text_col: str, label_col: str, id_col: str, documents: int = 8000) -> LineField:
    """Fit on about ``documents`` labelled texts, each line taking its document's label (1: good).

    Rows with a null label are left out. Without labelled rows every score is one half.
    """

    def make_worker():
        def lines(rows: pa.RecordBatch, texts: Texts) -> dict:
            features, _, bounds = line_features(texts)
            lists = pa.ListArray.from_arrays(pa.array(bounds * FEATURES, pa.int32()), pa.array(features.ravel()))
            return {"label": rows.column("label"), "features": lists}

        return lines

    labelled = training.where(F.col(label_col).isNotNull())
    rows = sample_rows(labelled, id_col, documents).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    found = expand_texts(rows, "text", "label int, features array<float>", make_worker).toArrow()
    if not found.num_rows:
        return LineField(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    lists = found.column("features").combine_chunks()
    features = lists.flatten().to_numpy().reshape(-1, FEATURES)
    bounds = np.append(0, np.cumsum(np.diff(lists.offsets.to_numpy()))) // FEATURES
    good = np.repeat(found.column("label").to_numpy().astype(np.int64), np.diff(bounds))
    return train(features, bounds, good)


def score_quality(df: DataFrame, field: LineField, text_col: str, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` up) to every row; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(field)

    def make_worker():
        field = shared.value

        def score(texts: Texts) -> list:
            scores = field.score(texts)
            return [scores, (scores >= threshold).astype(np.int32)]

        return score

    return map_texts(df, text_col, "score double, predicted int", make_worker)


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> LineField:
    """The field learned from the ``quality`` labels of two of three folds."""
    known = labels.where(F.col("quality").isNotNull() & (fold("doc_id", 3) != 1)).select("doc_id", "quality")
    return fit_line_field(documents.select("doc_id", "text").join(known, "doc_id"), "text", "quality", "doc_id")


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    field = fit_on_labels(documents, labels)
    scored = score_quality(documents.select("doc_id", "text"), field, "text")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
