"""Benchmark passages in texts, found by spaced seeds.

Words are lower-cased runs of letters and digits. A passage is a window of
words that agrees with a window of a benchmark item in enough places; an item
shorter than the window is searched as a whole.

A seed is a mask over a window: the words at its open positions are hashed
together, those at the others are ignored, so a replaced word there does not
hide the passage. The masks of a window ignore every choice of as many groups
of positions as words may be replaced. Wherever the replaced words are, one mask
ignores them all, so no passage is missed.

The seeds of texts and items are joined as tables. A text first drops the seeds
that a bit table of the benchmark's seeds rules out, and counts equal windows once.
Each pair of windows that the join finds is compared word by word.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import WORD_BYTES, Texts, expand_texts, span_hashes, stored

# Agreeing words of a window are kept as the bits of a long.
LONGEST_WINDOW = 64

_FACTORS = np.random.default_rng(99).integers(1, 1 << 62, LONGEST_WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def needed_words(size: int, share: float) -> int:
    """How many words of a window must agree."""
    return ceil(share * size - 1e-9)


def masks(size: int, share: float) -> list[np.ndarray]:
    """Masks over a window (true: open), one of which ignores all replaced words wherever they are."""
    replaced = size - needed_words(size, share)
    groups = np.arange(size) % (replaced + 2)
    return [~np.isin(groups, ignored) for ignored in combinations(range(replaced + 2), replaced)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between sums over all bits."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x9E3779B97F4A7C15)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


class SeedFilter:
    """A table of bits, two for each seed of the benchmark; a seed without both is not among them."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.shift = np.uint64(64 - int(log2(len(cells))))

    @classmethod
    def of(cls, seeds: DataFrame, most_cells: int) -> SeedFilter:
        """The filter for a stored table of seeds: half a cell of 64 bits for each, ``most_cells`` at most."""
        bits = min(int(log2(most_cells)), max(10, ceil(log2(seeds.count() / 2 + 1))))
        seed = F.col("seed")
        places = F.explode(F.array(*[
            F.struct(F.shiftrightunsigned(s, 64 - bits).alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int")).alias("bit"))
            for s, at in ((seed, seed.bitwiseAND(63)), (F.shiftleft(seed, 24), F.shiftrightunsigned(seed, 6).bitwiseAND(63)))
        ])).alias("place")
        found = seeds.select(places).groupBy("place.cell").agg(F.bit_or("place.bit").alias("bits")).toArrow()
        cells = np.zeros(1 << bits, np.uint64)
        cells[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        return cls(cells)

    def positions(self, seeds: np.ndarray) -> np.ndarray:
        """Positions of the seeds that may be among the benchmark's."""
        one, last = np.uint64(1), np.uint64(63)
        at = np.flatnonzero((self.cells[seeds >> self.shift] >> (seeds & last)) & one)
        left = seeds[at]
        return at[((self.cells[(left << np.uint64(24)) >> self.shift] >> ((left >> np.uint64(6)) & last)) & one).astype(bool)]


def seeded_windows(texts: Texts, sizes: list[int], share: float, known: SeedFilter | None = None, longest: int | None = None) -> dict:
    """Each text's different windows of the given sizes with their seeds.

    ``known`` keeps only seeds that may be in it. With ``longest``, a text has
    windows of that size only, or one window if it is shorter.
    """
    starts, ends, bounds = texts.spans(WORD_BYTES)
    words = span_hashes(texts.data, starts, ends)
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), lengths)
    short_words = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
    columns = {name: [np.zeros(0, np.int64)] for name in ("text", "seed", "place", "start_byte", "end_byte")}
    values, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for size in sizes:
        count = len(words) - size + 1
        if count <= 0:
            continue
        inside = owner[:count] == owner[size - 1 :]
        if longest:
            inside &= np.minimum(lengths, longest)[owner[:count]] == size
        terms = [words[i : i + count] * _FACTORS[i] for i in range(size)]
        whole = mixed(np.sum(terms, axis=0, dtype=np.uint64)) + owner[:count].astype(np.uint64) * _FACTORS[0]
        for number, mask in enumerate(masks(size, share)):
            total = np.full(count, size << 32 | number, np.uint64)
            for i in np.flatnonzero(mask):
                total += terms[i]
            seeds = mixed(total)
            at = known.positions(seeds) if known else np.arange(count)
            at = at[inside[at]]
            at = at[np.unique(whole[at], return_index=True)[1]]
            text = owner[at]
            columns["text"].append(text)
            columns["seed"].append(seeds[at].view(np.int64))
            columns["place"].append(at - bounds[text])
            columns["start_byte"].append(starts[at] - texts.offsets[text])
            columns["end_byte"].append(ends[at + size - 1] - texts.offsets[text])
            values.append(short_words[at[:, None] + np.arange(size)].ravel())
            counts.append(np.full(len(at), size))
    found = {name: np.concatenate(parts) for name, parts in columns.items()}
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return found | {"words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))}


def window_table(df: DataFrame, key: str, sizes: list[int], share: float, known=None, longest: int | None = None) -> DataFrame:
    """:func:`seeded_windows` of the column ``text`` as a table; ``known`` is a broadcast filter."""

    def make_worker():
        allowed = known.value if known else None

        def windows(rows: pa.RecordBatch, texts: Texts) -> dict:
            found = seeded_windows(texts, sizes, share, allowed, longest)
            return {key: rows.column(key).take(pa.array(found.pop("text")))} | found

        return windows

    kind = df.schema[key].dataType.simpleString()
    return expand_texts(df, "text", f"{key} {kind}, seed long, place long, start_byte long, end_byte long, words array<int>", make_worker)


def find_passages(
    df: DataFrame,
    id_col: str,
    text_col: str,
    benchmark: DataFrame,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    share: float = 0.8,
    least_words: int = 1,
    filter_cells: int = 1 << 23,
) -> DataFrame:
    """Texts that hold a passage of a benchmark item, one row for each text and item.

    A passage agrees in ``share`` of ``window`` consecutive words, or of the
    whole item if it is shorter. Items of fewer than ``least_words`` words are
    left out; a very short item is found in every text that happens to use its words.

    Returns ``id``, ``item``, ``similarity`` (share of agreeing words in the
    best window), ``matched_words`` (words of the item that agree in any of its
    windows, equal windows counted once) and the byte range of the best window. Null and empty
    texts and items have no passages. Rows with the same id are reported together.

    Only the bit table that rules out seeds is sent to all tasks, at most
    ``filter_cells`` (a power of two) times eight bytes. A larger benchmark
    makes it less selective, not the result less complete.
    """
    if not 0 < share <= 1 or not 0 < window <= LONGEST_WINDOW:
        raise ValueError(f"share must be in (0, 1] and window in 1 to {LONGEST_WINDOW}")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    sizes = list(range(min(least_words, window), window + 1))
    known = window_table(items, "item", sizes, share, longest=window).select("item", "seed", "place", F.col("words").alias("item_words"))
    known = stored(known, "benchmark-seeds")
    used = [r[0] for r in known.select(F.size("item_words")).distinct().collect()]
    shared = df.sparkSession.sparkContext.broadcast(SeedFilter.of(known, filter_cells))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pairs = window_table(rows, "id", sorted(used), share, shared).drop("place").join(known, "seed")
    return _best_windows(pairs, share)


def _best_windows(pairs: DataFrame, share: float) -> DataFrame:
    """Compare the windows of each pair and sum up what agrees for each text and item."""

    def shifted(function: str, value, by):
        return F.call_function(function, value, by.cast("int"))

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    same = F.transform("words", lambda word, i: F.when(word == F.get("item_words", i), shifted("shiftleft", one, i)).otherwise(none))
    size, offset = F.size("words"), F.col("place") % 64
    compared = pairs.withColumn("same", F.aggregate(same, none, lambda a, b: a.bitwiseOR(b))).withColumn("agreeing", F.bit_count("same"))
    passages = compared.where(F.col("agreeing") >= F.ceil(share * size - 1e-9))
    # The agreeing words of an item, as bits in blocks of 64 positions; a window lies in two of them at most.
    block = F.floor(F.col("place") / 64)
    after = F.when(offset > 0, shifted("shiftrightunsigned", F.col("same"), 64 - offset)).otherwise(none)
    blocks = F.array(
        F.struct(block.alias("number"), shifted("shiftleft", F.col("same"), offset).alias("bits")),
        F.struct((block + 1).alias("number"), after.alias("bits")),
    )
    best = F.struct((F.col("agreeing") / size).alias("similarity"), (-F.col("start_byte")).alias("before"), "end_byte")
    parts = passages.select("id", "item", best.alias("best"), F.explode(blocks).alias("block")).where("block.bits <> 0")
    words = parts.groupBy("id", "item", "block.number").agg(F.bit_or("block.bits").alias("bits"), F.max("best").alias("best"))
    found = words.groupBy("id", "item").agg(F.sum(F.bit_count("bits")).alias("matched_words"), F.max("best").alias("best"))
    return found.select(
        "id", "item", "best.similarity", "matched_words", (-F.col("best.before")).alias("start_byte"), F.col("best.end_byte").alias("end_byte")
    )


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with passages of the benchmark, one row for each document and item."""
    return find_passages(documents, "doc_id", "text", benchmark).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "matched_words", "start_byte", "end_byte"
    )
