"""Language identification by prediction by partial matching.

Every language has a context tree over bytes: for each context of up to three
bytes, how often each byte followed it. A byte costs -log2 of its probability
in the longest context seen in that language; a byte new to that context is
reached through an escape, whose probability follows from the number of
different bytes seen there (method C), and shorter contexts share the escape's
mass without the bytes already excluded. The text belongs to the language that
codes it in the fewest bits.

Statistics are frozen after training, so all code lengths are computed
beforehand and a text is scored by table lookups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import Texts, expand_texts, fold, map_texts, row_sums, sample_rows

UNDETERMINED = "und"
ORDER = 3

# Symbols of the trees: white space 0, other ASCII signs 1, digits 2, letters
# without case 3 to 28, then each byte above ASCII by itself.
SYMBOL = np.ones(256, np.int64)
SYMBOL[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
SYMBOL[0x30:0x3A] = 2
SYMBOL[0x41:0x5B] = SYMBOL[0x61:0x7B] = np.arange(3, 29)
SYMBOL[0x80:] = np.arange(29, 157)
SYMBOLS = 157


def contexts_and_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the code of the three symbols before it, and its own symbol.

    A text counts as preceded by white space.
    """
    size = len(texts.data)
    symbols = SYMBOL[texts.data]
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    context = np.zeros(size, np.int64)
    for back in range(ORDER, 0, -1):
        earlier = np.zeros(size, np.int64)
        earlier[back:] = symbols[: size - back]
        for first in range(back):
            at = starts + first
            earlier[at[at < size]] = 0
        context = context * SYMBOLS + earlier
    # A text shorter than the context leaves its zeros in the next one, where they belong too.
    return context, symbols


def ngram_counts(training: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """How often each language shows each sequence of three context symbols and a symbol."""

    def make_worker():
        def count(rows: pa.RecordBatch, texts: Texts) -> dict:
            context, symbols = contexts_and_symbols(texts)
            labels = rows.column("label").dictionary_encode()
            of_byte = np.repeat(labels.indices.to_numpy(), np.diff(texts.offsets)).astype(np.int64)
            grams, counts = np.unique(of_byte * SYMBOLS**4 + context * SYMBOLS + symbols, return_counts=True)
            return {
                "label": labels.dictionary.take(pa.array(grams // SYMBOLS**4)),
                "gram": grams % SYMBOLS**4,
                "n": counts.astype(np.int64),
            }

        return count

    rows = training.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    counts = expand_texts(rows, "text", "label string, gram long, n long", make_worker)
    return counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Code lengths of every symbol after every kept context, for all languages."""

    def __init__(self, languages: list[str], row_of_context: np.ndarray, bits: np.ndarray):
        self.languages = languages
        self.row_of_context = row_of_context
        self.bits = bits

    @classmethod
    def build(cls, labels: np.ndarray, grams: np.ndarray, counts: np.ndarray, contexts: int, least: int) -> ContextTrees:
        """Trees from n-gram counts, keeping at most ``contexts`` contexts of each order.

        Contexts met fewer than ``least`` times fall back to a shorter one.
        """
        languages, language = np.unique(labels, return_inverse=True)
        row_of_context = np.zeros(SYMBOLS**ORDER, np.int32)
        suffixes = np.arange(SYMBOLS**ORDER)
        tables = np.full((len(languages), 1, SYMBOLS), 1 / SYMBOLS)
        for order in range(ORDER + 1):
            span = SYMBOLS**order
            key, symbol = grams // SYMBOLS % span, grams % SYMBOLS
            keys, where = np.unique(key, return_inverse=True)
            met = np.bincount(where, counts)
            kept = np.flatnonzero(met >= least) if order else np.arange(len(keys))
            kept = np.sort(kept[np.argsort(-met[kept], kind="stable")[:contexts]])
            place = np.full(len(keys), -1)
            place[kept] = np.arange(len(kept))
            place, keys = place[where], keys[kept]
            seen = np.zeros((len(languages), len(keys), SYMBOLS))
            np.add.at(seen, (language[place >= 0], place[place >= 0], symbol[place >= 0]), counts[place >= 0])
            # So far the map leads to the longest kept context that is shorter than these.
            shorter = row_of_context[keys % max(1, span // SYMBOLS)]
            first = tables.shape[1]
            tables = np.concatenate([tables, _with_escapes(seen, tables[:, shorter])], axis=1)
            position = np.searchsorted(keys, suffixes % span).clip(0, max(0, len(keys) - 1))
            hit = keys[position] == suffixes % span if len(keys) else np.zeros(len(suffixes), bool)
            row_of_context[hit] = first + position[hit]
        bits = -np.log2(tables).transpose(1, 2, 0).reshape(-1, len(languages))
        return cls([str(x) for x in languages], row_of_context, np.ascontiguousarray(bits, np.float32))

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each language needs for each text."""
        context, symbols = contexts_and_symbols(texts)
        entry = self.row_of_context[context].astype(np.int64) * SYMBOLS + symbols
        return row_sums(self.bits[entry], texts.offsets)


def _with_escapes(seen: np.ndarray, inherited: np.ndarray) -> np.ndarray:
    """Probabilities of all symbols in each context, from its counts and the shorter context's probabilities."""
    total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
    rest = np.where(seen > 0, 0, inherited)
    rest_mass = rest.sum(-1, keepdims=True)
    escape = np.where(total == 0, 1.0, np.where(rest_mass > 0, kinds / np.maximum(total + kinds, 1), 0.0))
    own = seen / np.maximum(total, 1) * (1 - escape)
    return own + rest / np.maximum(rest_mass, 1e-300) * escape


def fit_context_trees(
    training: DataFrame,
    text_col: str,
    label_col: str,
    id_col: str,
    documents: int = 6000,
    contexts: int = 8000,
    least: int = 8,
) -> ContextTrees | None:
    """Learn the trees from about ``documents`` labelled texts; None when there is no labelled text.

    Rows without a label are left out.
    """
    labelled = training.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    counts = ngram_counts(sample_rows(labelled, id_col, documents), text_col, label_col).toArrow()
    if not counts.num_rows:
        return None
    labels, grams, n = (counts.column(k).to_numpy() for k in ("label", "gram", "n"))
    return ContextTrees.build(labels.astype(str), grams, n, contexts, least)


def identify_language(df: DataFrame, trees: ContextTrees | None, text_col: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the posterior) to every row.

    A null text, one without any letter, and every text when nothing was
    learned get ``und`` and score 0. Of languages with equal code lengths the
    alphabetically first wins.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def make_worker():
        trees = shared.value

        def predict(texts: Texts) -> list:
            strings = _strings(texts)
            known = pc.match_substring_regex(strings, r"\p{L}").to_numpy(zero_copy_only=False) & (trees is not None)
            if trees is None:
                return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
            bits = trees.code_lengths(texts)
            best = bits.argmin(1)
            share = 1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
            names = np.array([*trees.languages, UNDETERMINED], object)
            return [pa.array(names[np.where(known, best, -1)], pa.string()), np.where(known, share, 0.0)]

        return predict

    return map_texts(df, text_col, "lang_pred string, score double", make_worker)


def _strings(texts: Texts) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(texts.offsets)), pa.py_buffer(np.ascontiguousarray(texts.data)))


def document_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from the ``lang`` of two of three folds."""
    held_out = fold("doc_id", 3) == 1
    trees = fit_context_trees(documents.where(~held_out), "text", "lang", "doc_id")
    found = identify_language(documents.select("doc_id", "text"), trees, "text")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
