"""Groups of near copies by SimHash fingerprints and a Gray-ordered index.

A fingerprint is a majority vote, bit by bit, over the hashes of a text's word
shingles. Two fingerprints link when at most ``distance`` of their 64 bits
differ, and a group is everything that links reach.

The search works on distinct fingerprints. They are dealt out by pairs of bit
blocks: of ``distance + 2`` blocks, two at least are equal in any linked pair,
so each pair meets in a bucket of fingerprints that share two blocks. Inside a
bucket the fingerprints are sorted by Gray rank, which puts similar ones side
by side. Runs of neighbours form the leaves of a tree; an upper node keeps the
bits that all fingerprints below it share. A search goes down from the top,
adds up the differences in the shared bits and leaves a whole group as soon as
they exceed the distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.components import connected_components
from erpmart.llm.texts import Texts, map_texts, stored

FANOUT = 16
# Pairs of a fingerprint and a node that a search looks at together.
FRONTIER = 1 << 20


def fingerprints(texts: Texts, shingle: int, seed: int = 42) -> np.ndarray:
    """64-bit fingerprints; a text without words has fingerprint 0.

    Words are separated by ASCII white space, A-Z lower-cased. A text shorter
    than a shingle is one shingle. A bit is set if it is set in over half of
    the XXH64 hashes of the shingles, repeats included.
    """
    data, offsets = texts.data.tobytes(), texts.offsets.tolist()
    hashes, bounds = [], [0]
    digest = xxhash.xxh64_intdigest
    for start, end in zip(offsets, offsets[1:], strict=False):
        words = data[start:end].lower().split()
        if words:
            text = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]).tolist()
            starts = [0, *ends]
            last = max(1, len(words) - shingle + 1)
            hashes.extend([digest(text[a : b - 1], seed) for a, b in zip(starts[:last], ends[min(shingle, len(words)) - 1 :], strict=False)])
        bounds.append(len(hashes))
    return majority(np.array(hashes, np.uint64), np.array(bounds))


def majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits set in over half of each range's hashes."""
    votes = np.zeros((len(bounds) - 1, 64), np.int64)
    filled = np.flatnonzero(np.diff(bounds) > 0)
    # Eight counters of a byte each fit a word; 255 hashes at most before they would overflow.
    for bit in range(8) if len(filled) else ():
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        steps = np.unique(np.concatenate([bounds[filled], np.arange(0, len(hashes), 255)]))
        sums = np.add.reduceat(ones, steps).view(np.uint8).reshape(-1, 8)
        at = np.searchsorted(steps, bounds[filled])
        votes[filled, bit::8] = np.add.reduceat(sums, at, axis=0, dtype=np.int64)
    set_bits = votes * 2 > np.diff(bounds)[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint_texts(df: DataFrame, text_col: str, shingle: int) -> DataFrame:
    """Add ``bits``, the fingerprint as a signed long, to every row; a null text counts as empty."""
    return map_texts(df, text_col, "bits long", lambda: lambda texts: [fingerprints(texts, shingle).view(np.int64)])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _nodes(bits: np.ndarray, shared: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pattern and mask of the bits that all children of each node share."""
    every = np.bitwise_and.reduceat(bits, starts)
    some = np.bitwise_or.reduceat(bits, starts)
    mask = np.bitwise_and.reduceat(shared, starts) & ~(every ^ some)
    return every & mask, mask


class GrayIndex:
    """Index of the fingerprints of many buckets; a search stays in its own bucket."""

    def __init__(self, bucket: np.ndarray, codes: np.ndarray):
        """Both arrays are sorted by bucket and, within it, by Gray rank."""
        self.codes = codes
        self.levels = []
        bits, shared, owner = codes, np.full(len(codes), ~np.uint64(0)), bucket
        while True:
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
            starts = np.flatnonzero(place % FANOUT == 0)
            bits, shared = _nodes(bits, shared, starts)
            self.levels.append((bits, shared, np.append(starts, len(owner))))
            owner = owner[starts]
            if len(np.unique(owner)) == len(owner):
                break
        self.top = np.searchsorted(owner, bucket)

    def links(self, distance: int):
        """Batches of positions (left, right) of linked codes, left before right."""
        most = max(1, FRONTIER // FANOUT ** len(self.levels))
        for start in range(0, len(self.codes), most):
            query = np.arange(start, min(start + most, len(self.codes)))
            node = self.top[query]
            for bits, shared, children in reversed(self.levels):
                differing = np.bitwise_count((self.codes[query] ^ bits[node]) & shared[node])
                near = differing <= distance
                query, node = query[near], node[near]
                sizes = children[node + 1] - children[node]
                ends = np.cumsum(sizes)
                node = np.arange(ends[-1] if len(ends) else 0) + np.repeat(children[node] - ends + sizes, sizes)
                query = np.repeat(query, sizes)
                later = node > query if bits is self.levels[0][0] else slice(None)
                query, node = query[later], node[later]
            near = np.bitwise_count(self.codes[query] ^ self.codes[node]) <= distance
            yield query[near], node[near]


def spanning_links(bucket: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each code that others reach within its bucket, the first code of that group.

    These links join the same groups as all linked pairs do, and there are
    fewer of them than codes.
    """
    order = np.lexsort((gray_rank(codes), bucket))
    bucket, codes = bucket[order], codes[order]
    root = np.arange(len(codes))
    for left, right in GrayIndex(bucket, codes).links(distance):
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while True:
                above = root[root]
                if (above == root).all():
                    break
                root = above
    moved = np.flatnonzero(root != np.arange(len(codes)))
    return codes[root[moved]], codes[moved]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``left``, ``right``) that join the distinct fingerprints ``bits`` into their groups."""
    blocks = distance + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    dealt = prints.select(
        "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "shared")
    ).select("bits", F.xxhash64("mask", "shared").alias("bucket"))
    # A fingerprint alone in its bucket has no partner there.
    crowded = dealt.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    together = dealt.join(crowded, "bucket", "left_semi").repartition("bucket").sortWithinPartitions("bucket")

    def search(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            bucket = table.column("bucket").to_numpy()
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            held = table.slice(whole)
            yield from linked(table.slice(0, whole))
        if held is not None:
            yield from linked(held)

    def linked(table):
        if table.num_rows:
            bucket, codes = (table.column(k).to_numpy() for k in ("bucket", "bits"))
            left, right = spanning_links(bucket, codes.view(np.uint64), distance)
            yield pa.RecordBatch.from_pydict({"left": left.view(np.int64), "right": right.view(np.int64)})

    return together.select("bits", "bucket").mapInArrow(search, "left long, right long").distinct()


def group_near_copies(df: DataFrame, id_col: str, text_col: str, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each row's id with its ``fingerprint`` (hex digits) and ``component_id``.

    The component is the smallest id among all rows that links reach, the
    row's own included. Texts without words share fingerprint 0 and link like
    any other. Repeated ids give a row each; null ids are no component's name
    unless all of its ids are null.
    """
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(fingerprint_texts(rows, "text", shingle).select("doc_id", "bits"), "fingerprints")
    heads = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(fingerprint_links(heads.select("bits"), distance))
    # Fingerprints without links are groups by themselves.
    grouped = heads.join(members, heads.bits == members.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("bits", "component_id"), "fingerprint-groups")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
