"""Texts of an Arrow batch as flat NumPy arrays, and the Spark plumbing around them.

A column of strings is one buffer of UTF-8 bytes with row offsets. Word
borders, word hashes and n-gram windows are computed over the whole buffer at
once, so the cost per byte does not depend on the number or length of rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpmart.session import run_folder

# Bytes of text handled at once inside a task. A longer text is handled alone.
SLICE_BYTES = 2 << 20

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# A random odd base and a random 64-bit value for each lower-cased byte.
_RANDOM = np.random.default_rng(20240229)
_BASE = int(_RANDOM.integers(1 << 62)) * 2 + 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The texts of a string column; a null counts as an empty text."""
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes, none across two texts.

        The third array gives each text's range of runs, as row offsets.
        """
        size = len(self.data)
        flags = np.zeros(size + 2, bool)
        flags[1:-1] = inside[self.data]
        border = np.zeros(size + 1, bool)
        border[self.offsets] = True
        here, before = flags[1:], flags[:-1]
        starts = np.flatnonzero(here & (border | ~before))
        ends = np.flatnonzero(before & (border | ~here))
        return starts, ends, np.searchsorted(starts, self.offsets)


_powers = np.ones((2, 1), np.uint64)


def _base_powers(size: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.empty((2, max(size, SLICE_BYTES + 1)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, upper and lower case A-Z alike; an empty span gives 0."""
    return hashes_of(hash_sums(data), starts, ends)


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`hashes_of` hashes any spans of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _base_powers(len(data) + 1)[0, :-1], out=sums[1:])
    return sums


def hashes_of(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As :func:`span_hashes`, from the running sums."""
    hashes = (sums[ends] - sums[starts]) * _base_powers(len(sums))[1, starts]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (along the first axis) over the ranges between ``bounds``; 0 for an empty one."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(bounds) > 0)
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return out


def slices(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive parts of ``batch`` with at most :data:`SLICE_BYTES` of text, or one longer text."""
    texts = Texts.of(batch.column(text_col))
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(texts.offsets, texts.offsets[start] + SLICE_BYTES, "right")) - 1
        end = max(start + 1, end)
        offsets = texts.offsets[start : end + 1]
        yield batch.slice(start, end - start), Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
        start = end


def map_texts(
    df: DataFrame,
    text_col: str,
    result: str,
    make_worker: Callable[[], Callable[[Texts], list]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts to the rows of ``df``.

    ``make_worker`` runs once in each task and returns a function from the
    texts of a slice to one array for each field of ``result`` (a schema
    string). Kept columns (all but the text's own unless named) follow their order; a
    result column replaces a kept one of the same name.
    """
    added = T._parse_datatype_string(result)
    kept = [f for f in df.schema.fields if f.name not in added.names and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    schema = T.StructType([*kept, *added.fields])

    def run(batches):
        worker = make_worker()
        for batch in batches:
            for part, texts in slices(batch, text_col):
                arrays = [part.column(name) for name in names]
                arrays += [a if isinstance(a, pa.Array) else pa.array(a) for a in worker(texts)]
                yield pa.RecordBatch.from_arrays(arrays, [*names, *added.names])

    return df.mapInArrow(run, schema)


def expand_texts(
    df: DataFrame, text_col: str, result: str, make_worker: Callable[[], Callable[[pa.RecordBatch, Texts], dict]]
) -> DataFrame:
    """Rows derived from whole texts, any number for each text.

    The worker gets the rows of a slice and their texts and returns the
    columns of ``result`` by name.
    """
    schema = T._parse_datatype_string(result)

    def run(batches):
        worker = make_worker()
        for batch in batches:
            for part, texts in slices(batch, text_col):
                yield pa.RecordBatch.from_pydict({k: pa.array(v) if not isinstance(v, pa.Array) else v for k, v in worker(part, texts).items()})

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the session's shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and Spark knows the table's size when it plans joins.
    """
    path = f"{run_folder(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their id; all rows when there are fewer."""
    rows = df.count()
    if rows <= most:
        return df
    share = int(most / rows * (1 << 31))
    return df.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 31)) < share)


def fold(id_col: str, folds: int) -> F.Column:
    """The cross-validation fold of a row: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))
