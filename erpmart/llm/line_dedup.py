"""Reversible removal of lines that many documents share.

A reference-count table says exactly in how many documents each line key
occurs. Documents can be added to it and taken out again at any time. The keys
that reach the limit also stand in cuckoo filters, one for each shard of the
key space, which are updated from the same changes: a key that reaches the
limit goes in, a key that falls below it is deleted.

The filters answer for most lines, without a join, that they are not common.
What they let through is settled by the exact table, so a filter's false alarm
costs a little work and never a line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import WHITESPACE, Texts, expand_texts, hash_sums, hashes_of, stored

SLOTS = 4
# Total size of the filters up to which every task holds them all.
FILTER_BYTES = 64 << 20


def line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (without its break), and each text's range of lines.

    A text has one line more than it has breaks, so an empty text has one.
    """
    breaks = np.flatnonzero(texts.data == 0x0A)
    before = np.searchsorted(breaks, texts.offsets)
    bounds = before + np.arange(len(texts) + 1)
    starts, ends = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
    opened = np.ones(bounds[-1], bool)
    opened[bounds[:-1]] = False
    starts[bounds[:-1]], starts[opened] = texts.offsets[:-1], breaks + 1
    closed = np.ones(bounds[-1], bool)
    closed[bounds[1:] - 1] = False
    ends[bounds[1:] - 1], ends[closed] = texts.offsets[1:], breaks
    return starts, ends, bounds


def line_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for every line and each text's range of lines.

    The key ignores white space at both ends and the case of A-Z. A blank line
    has key 0.
    """
    starts, ends, bounds = line_bounds(texts)
    solid = np.flatnonzero(~WHITESPACE[texts.data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(last > first)
    keys = np.zeros(len(starts), np.uint64)
    if len(filled):
        keys[filled] = hashes_of(hash_sums(texts.data), solid[first[filled]], solid[last[filled] - 1] + 1)
    return keys.view(np.int64), bounds


def document_keys(df: DataFrame, text_col: str) -> DataFrame:
    """The keys of the lines that each text has, once for each text; blank lines have none."""

    def make_worker():
        def keys(rows: pa.RecordBatch, texts: Texts) -> dict:
            found, bounds = line_keys(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            fresh = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))
            found, n = np.unique(found[fresh & (found != 0)], return_counts=True)
            return {"key": found, "documents": n.astype(np.int64)}

        return keys

    return expand_texts(df.select(F.col(text_col).alias("text")), "text", "key long, documents long", make_worker)


def change_counts(counts: DataFrame | None, added: DataFrame | None = None, deleted: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """Reference counts (``key``, ``documents``) after documents were added or deleted.

    Deleting documents that were added before restores the earlier table.
    """
    parts = [] if counts is None else [counts.select("key", "documents")]
    parts += [] if added is None else [document_keys(added, text_col)]
    parts += [] if deleted is None else [document_keys(deleted, text_col).select("key", (-F.col("documents")).alias("documents"))]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes.groupBy("key").agg(F.sum("documents").alias("documents")).where("documents > 0")


@dataclass
class CuckooFilter:
    """16-bit fingerprints of keys in two possible buckets each; 0 marks a free slot."""

    table: np.ndarray

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter that is at most four fifths full with ``keys`` keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        prints = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, first ^ self._step(prints)

    def _step(self, prints: np.ndarray) -> np.ndarray:
        return (prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been inserted; never false for one that was."""
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> CuckooFilter:
        """Add keys that are not in the filter yet; grows when a key finds no place is up to the caller."""
        moves = np.random.default_rng(1)
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            at = first if (self.table[first] == 0).any() else second
            for _ in range(500):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    break
                slot = int(moves.integers(SLOTS))
                mark, self.table[at, slot] = int(self.table[at, slot]), mark
                at ^= int(self._step(np.array([mark]))[0])
            else:
                raise OverflowError("the filter is full")
        return self

    def delete(self, keys: np.ndarray) -> CuckooFilter:
        """Take out keys that were inserted before."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            at = first if (self.table[first] == mark).any() else second
            self.table[at, np.flatnonzero(self.table[at] == mark)[0]] = 0
        return self


def shard_of(key: str, shards: int) -> F.Column:
    """The shard that a key belongs to, from bits that its bucket and fingerprint don't use."""
    return F.shiftrightunsigned(key, 32).bitwiseAND(0xFFFF) % shards


def build_filters(common: DataFrame, shards: int) -> DataFrame:
    """One filter (``shard``, ``buckets``, ``filter``) for each shard that has common keys."""

    def build(key, rows):
        keys = rows.column("key").to_numpy()
        size = len(keys)
        while True:
            try:
                table = CuckooFilter.sized_for(size).insert(keys).table
                break
            except OverflowError:
                size *= 2
        return pa.table({"shard": [key[0].as_py()], "buckets": [len(table)], "filter": [table.tobytes()]})

    sharded = common.select("key", shard_of("key", shards).alias("shard"))
    return sharded.groupBy("shard").applyInArrow(build, "shard long, buckets long, filter binary")


def change_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters after the set of common keys changed from ``before`` to ``after``.

    Only the shards' changed keys are inserted or deleted. A filter without
    room for its new keys is built anew.
    """
    gone = before.join(after, "key", "left_anti").select("key", F.lit(False).alias("added"))
    new = after.join(before, "key", "left_anti").select("key", F.lit(True).alias("added"))
    changes = gone.union(new).withColumn("shard", shard_of("key", shards))

    def change(key, old, rows):
        added = rows.column("added").to_numpy()
        keys = rows.column("key").to_numpy()
        if old.num_rows:
            table = np.frombuffer(old.column("filter")[0].as_py(), np.uint16).reshape(-1, SLOTS).copy()
        else:
            table = CuckooFilter.sized_for(len(keys)).table
        changed = CuckooFilter(table).delete(keys[~added])
        try:
            table = changed.insert(keys[added]).table
        except OverflowError:
            return pa.table({"shard": [key[0].as_py()], "buckets": [0], "filter": [b""]})
        return pa.table({"shard": [key[0].as_py()], "buckets": [len(table)], "filter": [table.tobytes()]})

    changed = stored(
        filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, "shard long, buckets long, filter binary"),
        "line-filters",
    )
    full = changed.where("buckets = 0").select("shard")
    again = after.withColumn("shard", shard_of("key", shards)).join(full, "shard", "left_semi")
    return changed.where("buckets > 0").unionByName(build_filters(again, shards))


def candidate_lines(df: DataFrame, id_col: str, text_col: str, filters: DataFrame, shards: int) -> DataFrame:
    """Keys of lines that may be common, with their document: (``id``, ``key``).

    Tasks hold all filters when these take at most :data:`FILTER_BYTES`;
    otherwise every key is a candidate and the exact table alone decides.
    """
    size = filters.agg(F.coalesce(F.sum(F.length("filter")), F.lit(0))).first()[0]
    held = {r.shard: r["filter"] for r in filters.toLocalIterator()} if size <= FILTER_BYTES else None
    shared = df.sparkSession.sparkContext.broadcast(held)

    def make_worker():
        raw = shared.value
        tables = None if raw is None else {k: CuckooFilter(np.frombuffer(x, np.uint16).reshape(-1, SLOTS)) for k, x in raw.items()}

        def candidates(rows: pa.RecordBatch, texts: Texts) -> dict:
            keys, bounds = line_keys(texts)
            passed = np.full(len(keys), tables is None)
            shard = (keys >> 32 & 0xFFFF) % shards
            for number, table in (tables or {}).items():
                own = np.flatnonzero(shard == number)
                passed[own] = table.contains(keys[own])
            at = np.flatnonzero(passed & (keys != 0))
            owner = np.searchsorted(bounds, at, "right") - 1
            return {"id": rows.column("id").take(pa.array(owner)), "key": keys[at]}

        return candidates

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return expand_texts(rows, "text", f"id {df.schema[id_col].dataType.simpleString()}, key long", make_worker)


def drop_common_lines(df: DataFrame, id_col: str, text_col: str, common: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Each row's id, its text without the lines whose key is in ``common``, and both line counts.

    Returns ``id``, ``text``, ``n_lines`` (before) and ``n_dropped``. The lines
    that stay keep their order, joined by line breaks. A null text counts as
    one empty line. Rows with the same id are cleaned alike.
    """
    hits = candidate_lines(df, id_col, text_col, filters, shards).join(common.select("key"), "key", "left_semi")
    hits = hits.groupBy(F.col("id").alias("hit_id")).agg(F.collect_set("key").alias("keys"))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(hits, rows.id.eqNullSafe(hits.hit_id), "left").select("id", "text", "keys")
    schema = f"id {df.schema[id_col].dataType.simpleString()}, text string, n_lines long, n_dropped long"

    def make_worker():
        def clean(rows: pa.RecordBatch, texts: Texts) -> dict:
            n_lines = np.bincount(np.searchsorted(texts.offsets, np.flatnonzero(texts.data == 0x0A), "right") - 1, minlength=len(texts)) + 1
            strings = ["" if x is None else x for x in rows.column("text").to_pylist()]
            dropped = np.zeros(len(texts), np.int64)
            for i, wanted in enumerate(rows.column("keys").to_pylist()):
                if wanted:
                    own = Texts(texts.data[texts.offsets[i] : texts.offsets[i + 1]], np.array([0, texts.offsets[i + 1] - texts.offsets[i]]))
                    gone = np.isin(line_keys(own)[0], wanted)
                    dropped[i] = gone.sum()
                    strings[i] = "\n".join(line for line, out in zip(strings[i].split("\n"), gone.tolist(), strict=True) if not out)
            return {"id": rows.column("id"), "text": pa.array(strings, pa.string()), "n_lines": n_lines, "n_dropped": dropped}

        return clean

    return expand_texts(rows, "text", schema, make_worker)


def documents_without_common_lines(documents: DataFrame, least_documents: int = 10, shards: int = 16) -> DataFrame:
    """Every document's line counts and the digest of what is left of it.

    Lines found in ``least_documents`` documents or more are dropped everywhere.
    """
    common = stored(change_counts(None, added=documents).where(F.col("documents") >= least_documents), "common-lines")
    filters = stored(build_filters(common, shards), "line-filters")
    cleaned = drop_common_lines(documents.select("doc_id", "text"), "doc_id", "text", common, filters, shards)
    return cleaned.select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )
