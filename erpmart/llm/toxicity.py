"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: lower-cased runs of letters and digits and
their beginnings, which stand for the stem of an inflected or compound word,
all hashed. The machine adds a weight for each term and, for every pair of terms
that occur together, the product of their factor vectors, so that a harmless
word beside another can count although neither does alone.

Terms that tell about the label in the training sample enter the machine, alone
or only together with another term; all others have weight and factors zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import WORD_BYTES, Texts, expand_texts, fold, hash_sums, hashes_of, map_texts, row_sums, sample_rows, stored


# Bytes of the word beginnings that count as terms beside the whole word.
STEMS = (4, 5, 6, 7)

# Distinct training rows that one step of the training looks at.
PART_ROWS = 10_000


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word (a row) and its beginnings (columns), and each text's range of words."""
    starts, ends, bounds = texts.spans(WORD_BYTES)
    variants = [ends, *(np.minimum(starts + size, ends) for size in STEMS)]
    sums = hash_sums(texts.data)
    return np.stack([hashes_of(sums, starts, until) for until in variants], 1), bounds


@dataclass
class FactorizationMachine:
    """``bias + sum(w[i]) + sum over pairs of <v[i], v[j]>`` over the terms of a text."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of the label for each text."""
        found, bounds = self.found_terms(texts)
        sums = row_sums(self.factors[found], bounds)
        squares = row_sums((self.factors**2).sum(1)[found], bounds)
        logit = self.bias + row_sums(self.weights[found], bounds) + ((sums**2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the label for rows of 0/1 terms, one column for each term of the machine."""
        sums = x @ self.factors
        return self.bias + x @ self.weights + ((sums**2).sum(1) - x @ (self.factors**2).sum(1)) / 2

    def found_terms(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the machine's terms in each text, each once, and each text's range of them."""
        hashes, bounds = term_hashes(texts)
        hashes, bounds = hashes.ravel(), bounds * (1 + len(STEMS))
        # Most terms fail at the first look, a table indexed by the upper 16 bits.
        first = np.zeros(1 << 16, bool)
        first[self.terms >> np.uint64(48)] = True
        at = np.flatnonzero(first[hashes >> np.uint64(48)])
        place = np.searchsorted(self.terms, hashes[at]).clip(0, max(0, len(self.terms) - 1))
        at, place = (x[self.terms[place] == hashes[at]] for x in (at, place)) if len(self.terms) else (at, place)
        owner = np.searchsorted(bounds, at, "right") - 1
        both = np.unique(owner * len(self.terms) + place)
        return both % max(1, len(self.terms)), np.searchsorted(both, np.arange(len(texts) + 1) * len(self.terms))


def text_terms(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """The distinct hashed terms of each text as (row, label, terms)."""

    def make_worker():
        def terms(rows: pa.RecordBatch, texts: Texts) -> dict:
            hashes, bounds = term_hashes(texts)
            hashes = hashes.view(np.int64)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            return {"row": rows.column("row"), "label": rows.column("label"), "terms": pa.array(sets, pa.list_(pa.int64()))}

        return terms

    rows = df.select(
        F.monotonically_increasing_id().alias("row"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")
    )
    return expand_texts(rows, "text", "row long, label int, terms array<long>", make_worker)


def term_counts(sets: DataFrame) -> DataFrame:
    """In how many texts with label 1 (``pos``) and 0 (``neg``) each term occurs."""
    return sets.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.when(F.col("label") == 1, 1)).cast("double").alias("pos"),
        F.count(F.when(F.col("label") == 0, 1)).cast("double").alias("neg"),
    )


def associated_terms(counts: DataFrame, positives: int, negatives: int, most: int, least_rows: int) -> list[int]:
    """The ``most`` terms whose presence tells most about the label (likelihood-ratio statistic)."""
    total = positives + negatives

    def part(cell, row, column):
        return F.when(cell > 0, cell * F.log(cell * total / (row * column))).otherwise(0.0)

    met = F.col("pos") + F.col("neg")
    statistic = 2 * (
        part(F.col("pos"), met, F.lit(positives))
        + part(F.col("neg"), met, F.lit(negatives))
        + part(positives - F.col("pos"), total - met, F.lit(positives))
        + part(negatives - F.col("neg"), total - met, F.lit(negatives))
    )
    ranked = counts.where(met >= least_rows).withColumn("statistic", statistic).where(F.col("statistic") > 15)
    return [r.term for r in ranked.orderBy(F.desc("statistic"), "term").limit(most).select("term").collect()]


def frequent_terms(counts: DataFrame, most: int, least_rows: int) -> list[int]:
    """The ``most`` terms that occur in most texts, whatever their label."""
    met = F.col("pos") + F.col("neg")
    return [r.term for r in counts.where(met >= least_rows).orderBy(met.desc(), "term").limit(most).select("term").collect()]


def paired_terms(x: np.ndarray, y: np.ndarray, most_pairs: int = 20, least: float = 40) -> np.ndarray:
    """Columns of the 0/1 terms ``x`` that tell about the label ``y`` together with another.

    Among the texts with one term of such a pair, the label depends on the
    other, and the other way round (both likelihood-ratio statistics reach ``least``).
    An insult and a usual word are no pair: beside the insult the word tells nothing.
    Texts with the strongest pair are set aside before the next one is sought,
    so that a term does not come with every word of its language.
    """
    x, y, _ = distinct_rows(x, y)
    chosen = set()
    for _ in range(most_pairs):
        strength = pair_strength(x.T @ x, x[y > 0].T @ x[y > 0])
        first, second = divmod(int(strength.argmax()), x.shape[1])
        if strength[first, second] < least:
            break
        chosen |= {first, second}
        others = x[:, first] * x[:, second] == 0
        x, y = x[others], y[others]
    return np.array(sorted(chosen), int)


def pair_strength(both: np.ndarray, labelled: np.ndarray) -> np.ndarray:
    """How much each of two terms tells about the label beside the other.

    ``both`` counts the texts with both terms, ``labelled`` those of them with label 1.
    """
    rows, positive = both.diagonal()[:, None], labelled.diagonal()[:, None]

    def part(cell, row, column):
        return cell * np.log(np.maximum(cell * rows, 1) / np.maximum(row * column, 1))

    statistic = 2 * (
        part(labelled, both, positive)
        + part(both - labelled, both, rows - positive)
        + part(positive - labelled, rows - both, positive)
        + part(rows - both - positive + labelled, rows - both, rows - positive)
    )
    return np.minimum(statistic, statistic.T)


def presence(sets: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``chosen`` terms (sorted) each text holds, as a 0/1 matrix, and the labels."""
    wanted = F.array(*[F.lit(int(t)) for t in chosen.view(np.int64)])
    found = sets.select("label", F.array_intersect("terms", wanted).alias("terms")).toArrow()
    lists = found.column("terms").combine_chunks()
    present = np.zeros((found.num_rows, len(chosen)), np.float32)
    row = np.repeat(np.arange(found.num_rows), np.diff(lists.offsets.to_numpy()))
    present[row, np.searchsorted(chosen, lists.flatten().to_numpy().view(np.uint64))] = 1
    return present, found.column("label").to_numpy().astype(np.float32)


def fit_machine(
    training: DataFrame,
    text_col: str,
    label_col: str,
    id_col: str,
    rows: int = 12_000,
    terms: int = 400,
    pair_terms: int = 2_000,
    factors: int = 4,
    steps: int = 400,
) -> FactorizationMachine:
    """Fit on about ``rows`` labelled texts; label 1 is the one to find.

    ``terms`` bounds the terms that tell about the label alone. Pairs are sought
    among these and the ``pair_terms`` most frequent terms, in texts with label 1
    that a machine without pairs misses and all texts with label 0.

    Rows with a null label are left out. Without both labels the machine
    scores every text with the label's share.
    """
    labelled = training.where(F.col(label_col).isNotNull())
    sets = stored(text_terms(sample_rows(labelled, id_col, rows), text_col, label_col), "toxicity-terms")
    sizes = {r.label: r["count"] for r in sets.groupBy("label").count().collect()}
    positives, negatives = sizes.get(1, 0), sizes.get(0, 0)
    bias = float(np.log((positives + 0.5) / (negatives + 0.5)))
    if not positives or not negatives:
        return FactorizationMachine(np.zeros(0, np.uint64), bias, np.zeros(0), np.zeros((0, factors)))
    counts = stored(term_counts(sets), "toxicity-counts")
    alone = associated_terms(counts, positives, negatives, terms, least_rows=3)
    candidates = {*alone, *frequent_terms(counts, pair_terms, least_rows=20)}
    candidates = np.sort(np.array(list(candidates), np.int64).view(np.uint64))
    x, y = presence(sets, candidates)
    telling = np.isin(candidates, np.array(alone, np.int64).view(np.uint64))

    def fitted(used: np.ndarray) -> FactorizationMachine:
        return train(candidates[used], *with_thinned_rows(x[:, used], y, telling[used]), bias, factors, steps)

    machine = fitted(telling)
    open_rows = (y == 0) | (machine.logits(x[:, telling]) < 0)
    pairs = paired_terms(x[open_rows], y[open_rows])
    return fitted(telling | np.isin(np.arange(len(candidates)), pairs)) if len(pairs) else machine


def with_thinned_rows(
    x: np.ndarray, y: np.ndarray, telling: np.ndarray | None = None, copies: int = 4, share: float = 0.25
) -> tuple[np.ndarray, np.ndarray]:
    """The rows and ``copies`` of each that keep only a ``share`` of its ``telling`` terms (all by default).

    Texts with the label mostly hold several telling terms. The copies teach
    the machine what each is worth where it stands alone. A copy that lost all
    of them says nothing about them and is left out. Terms that tell only in
    pairs stay together.
    """
    telling = np.ones(x.shape[1], bool) if telling is None else telling
    some = x[:, telling].any(1)
    random = np.random.default_rng(11)
    rows, labels = [x], [y]
    for _ in range(copies):
        thin = x.copy()
        thin[:, telling] *= random.random((len(x), int(telling.sum())), np.float32) < share
        useful = thin[:, telling].any(1) | ~some
        rows.append(thin[useful])
        labels.append(y[useful])
    return np.concatenate(rows), np.concatenate(labels)


def distinct_rows(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows of 0/1 terms and labels, and the share of all rows that each stands for."""
    packed = np.packbits(np.column_stack([x, y]).astype(bool), axis=1)
    _, first, counts = np.unique(packed, axis=0, return_index=True, return_counts=True)
    return x[first], y[first], (counts / len(x)).astype(np.float32)


def train(terms: np.ndarray, x: np.ndarray, y: np.ndarray, bias: float, factors: int, steps: int, decay: float = 2e-4) -> FactorizationMachine:
    """Minimise the logistic loss with Adam over the rows of ``x`` (one 0/1 column for each term).

    Many rows are dealt into random parts of about ``PART_ROWS``, one for each step in turn.
    """
    x, y, share = distinct_rows(x, y)
    dealt = np.random.default_rng(5).permutation(len(x))
    parts = [(x[rows], y[rows], share[rows] / share[rows].sum()) for rows in np.array_split(dealt, max(1, len(x) // PART_ROWS))]
    size = x.shape[1]
    values = np.zeros((size, 1 + factors), np.float32)
    values[:, 1:] = np.random.default_rng(7).normal(0, 0.05, (size, factors))
    mean, square, bias_mean, bias_square = np.zeros_like(values), np.zeros_like(values), 0.0, 0.0
    count = share @ x / share.min(initial=1)
    for step in range(1, steps + 1):
        x, y, share = parts[step % len(parts)]
        sums = x @ values[:, 1:]
        logit = bias + x @ values[:, 0] + ((sums**2).sum(1) - x @ (values[:, 1:] ** 2).sum(1)) / 2
        # In 32 bits like x, which would be converted as a whole otherwise.
        error = ((1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y) * share).astype(np.float32)
        weight = x.T @ error
        gradient = np.empty_like(values)
        gradient[:, 0] = weight
        gradient[:, 1:] = x.T @ (error[:, None] * sums) - weight[:, None] * values[:, 1:]
        gradient += decay * values / np.sqrt(np.maximum(count, 1))[:, None]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        bias_gradient = float(error.sum())
        bias_mean, bias_square = 0.9 * bias_mean + 0.1 * bias_gradient, 0.99 * bias_square + 0.01 * bias_gradient**2
        fresh, fresh_square = 1 - 0.9**step, 1 - 0.99**step
        values -= 0.05 * (mean / fresh) / (np.sqrt(square / fresh_square) + 1e-7)
        bias -= 0.05 * (bias_mean / fresh) / (np.sqrt(bias_square / fresh_square) + 1e-7)
    return FactorizationMachine(terms, float(bias), values[:, 0].astype(np.float64), values[:, 1:].astype(np.float64))


def score_texts(df: DataFrame, machine: FactorizationMachine, text_col: str, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` up) to every row; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(machine)

    def make_worker():
        machine = shared.value

        def score(texts: Texts) -> list:
            scores = machine.score(texts)
            return [scores, (scores >= threshold).astype(np.int32)]

        return score

    return map_texts(df, text_col, "score double, predicted int", make_worker)


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds."""
    held_out = fold("doc_id", 3) == 1
    known = labels.where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    machine = fit_machine(documents.select("doc_id", "text").join(known, "doc_id"), "text", "toxic", "doc_id")
    scored = score_texts(documents.select("doc_id", "text"), machine, "text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
