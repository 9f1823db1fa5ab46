"""Ranked search for the words of given texts, by masks of matched terms.

Documents are read once into a table of matched terms and their counts, which
also gives the corpus statistics. For the ranking, each task takes documents
in portions and sets, for every query, one bit for each query term a document
holds. Documents with the same mask form a group whose score has an upper
limit: the sum of the portion's highest contributions of its terms. Groups are
scored from the highest limit down, until no further group can reach the
scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.ranking import best_rows
from erpmart.llm.texts import LOWER, WORD_BYTES, Texts, expand_texts, map_texts, stored

# Matched terms of documents that are ranked together in a task.
PORTION_TERMS = 4_000_000

# Parts of a term's weight: highest share of a term's occurrences, and how
# much a text's length counts against it, in percent.
SCALE = 1_000_000_000
LENGTH_SHARE = 25


def tokens(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, A-Z in lower case, and the range of each text's terms."""
    starts, ends, bounds = texts.spans(WORD_BYTES)
    letters = LOWER[texts.data[WORD_BYTES[texts.data]]]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), bounds


def query_terms(queries: DataFrame, text_col: str) -> DataFrame:
    """The rows of ``queries`` for each of their terms, with ``term``; repeats give a row each."""

    def make_worker():
        def split(texts: Texts) -> list:
            terms, bounds = tokens(texts)
            return [pa.LargeListArray.from_arrays(bounds, terms).cast(pa.list_(pa.string()))]

        return split

    return map_texts(queries, text_col, "terms array<string>", make_worker).withColumn("term", F.explode("terms")).drop("terms")


def matched_terms(df: DataFrame, id_col: str, text_col: str, vocabulary: pa.Array) -> DataFrame:
    """``id``, number of terms ``n``, and the places in ``vocabulary`` and counts of the terms it has."""
    size = len(vocabulary)

    def make_worker():
        def count(texts: Texts) -> list:
            terms, bounds = tokens(texts)
            place = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            known = place >= 0
            pairs, counts = np.unique(text[known] * size + place[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in ((pairs % max(size, 1)).astype(np.int32), counts.astype(np.int64))]
            return [np.diff(bounds), *lists]

        return count

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, "text", "n long, terms array<int>, counts array<long>", make_worker, keep=["id"])


@dataclass
class Statistics:
    """Documents with terms, their terms with repeats, and the weight of each vocabulary term."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, matched: DataFrame, size: int) -> Statistics:
        totals = matched.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(size)
        # At most one row for each vocabulary term.
        for term, count in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * held + 1))).astype(np.int64)
        return cls(totals[0], totals[1], weights)


class Portion:
    """Some documents as lists of postings, one for each vocabulary term."""

    def __init__(self, rows: pa.Table, statistics: Statistics):
        # Documents in the order of their ids, so that the earlier of two equal scores comes first.
        rows = rows.take(pc.sort_indices(rows, [("id", "ascending")])).combine_chunks()
        self.ids = rows.column("id")
        terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
        terms, counts, sizes = terms.flatten().to_numpy(), counts.flatten().to_numpy(), pc.list_value_length(terms).to_numpy()
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * rows.column("n").to_numpy() * statistics.documents // max(statistics.terms, 1)
        order = np.argsort(terms, kind="stable")
        self.documents = np.repeat(np.arange(len(sizes)), sizes)[order]
        counts, terms = counts[order], terms[order]
        self.scores = statistics.weights[terms] * (SCALE * counts // (1000 * counts + 12 * length[self.documents]))
        self.bounds = np.searchsorted(terms, np.arange(len(statistics.weights) + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``most`` best documents for a query that score at least ``floor``."""
        lists = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms]
        masks = np.zeros((-(-len(terms) // 64), len(self.ids)), np.uint64)
        for k, where in enumerate(lists):
            masks[k // 64, self.documents[where]] |= np.uint64(1 << k % 64)
        hit = np.flatnonzero(masks.any(0))
        group = np.zeros(len(hit), np.int64)
        for word in masks[:, hit]:
            _, code = np.unique(word, return_inverse=True)
            _, first, group = np.unique(group * (len(hit) + 1) + code, return_index=True, return_inverse=True)
        if not len(hit):
            return hit, hit
        limits = np.zeros(len(first), np.int64)
        for k, where in enumerate(lists):
            if where.stop > where.start:
                held = masks[k // 64, hit[first]] >> np.uint64(k % 64) & np.uint64(1)
                limits += held.astype(np.int64) * (self.scores[where].max() * repeats[k])
        ranked = np.argsort(-limits, kind="stable")
        members = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        places, scores, done, step = hit[:0], hit[:0], 0, 4
        while done < len(ranked) and limits[ranked[done]] >= floor:
            groups = ranked[done : done + step]
            groups = groups[limits[groups] >= floor]
            documents = hit[np.sort(np.concatenate([members[(ends[g - 1] if g else 0) : ends[g]] for g in groups]))]
            places, scores = np.append(places, documents), np.append(scores, self._exact(documents, lists, repeats))
            kept = np.lexsort((places, -scores))[:most]
            places, scores = places[kept], scores[kept]
            if len(scores) == most:
                floor = max(floor, scores[-1])
            done, step = done + len(groups), step * 2
        return places[scores >= floor], scores[scores >= floor]

    def _exact(self, documents: np.ndarray, lists: list[slice], repeats: np.ndarray) -> np.ndarray:
        total = np.zeros(len(documents), np.int64)
        for where, times in zip(lists, repeats, strict=True):
            listed = self.documents[where]
            if len(listed):
                at = np.minimum(np.searchsorted(listed, documents), len(listed) - 1)
                total += np.where(listed[at] == documents, self.scores[where][at] * times, 0)
        return total


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold :data:`PORTION_TERMS` matched terms."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= PORTION_TERMS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search(
    df: DataFrame,
    id_col: str,
    text_col: str,
    queries: DataFrame,
    query_id: str,
    query_text: str,
    most: int = 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``most`` best rows of ``df`` for each query: ``query``, ``rank``, ``id``, ``score``.

    Queries go to the tasks in blocks of about ``block_bytes`` of text, so their number has no limit.
    Repeated queries count once; two texts under one id are ranked separately.
    Texts without terms match nothing. Rows with equal scores follow in the
    order of their ids, a null id last.
    """
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    terms = stored(query_terms(asked.withColumn("key", F.xxhash64("query", "text")), "text"), "query-terms")
    found = None
    for block in range(blocks):
        part = terms.where(F.pmod("key", F.lit(blocks)) == block).groupBy("query", "key", "term").agg(F.count("*").alias("repeats"))
        hits = _search_block(df, id_col, text_col, part.toArrow(), queries.schema[query_id].dataType.simpleString(), most)
        found = hits if found is None else found.union(hits)
    return found


def _search_block(df: DataFrame, id_col: str, text_col: str, terms: pa.Table, query_type: str, most: int) -> DataFrame:
    vocabulary = pc.unique(terms.column("term")).cast(pa.large_string())
    place = pc.index_in(terms.column("term").cast(pa.large_string()), value_set=vocabulary).to_numpy()
    keys, query, which = np.unique(terms.column("key").to_numpy(), return_index=True, return_inverse=True)
    asked = [(place[which == k], terms.column("repeats").to_numpy()[which == k]) for k in range(len(keys))]
    names = terms.column("query").take(pa.array(query)).combine_chunks()
    matched = stored(matched_terms(df, id_col, text_col, vocabulary), "matched-terms")
    statistics = Statistics.of(matched, len(vocabulary))

    def rank(batches):
        floors = [1] * len(asked)
        for rows in portions(batches):
            portion = Portion(rows, statistics)
            for k, (wanted, repeats) in enumerate(asked):
                places, scores = portion.best(wanted, repeats, most, floors[k])
                if len(scores) == most:
                    floors[k] = int(scores[-1])
                if len(scores):
                    same = np.full(len(scores), k)
                    columns = [names.take(pa.array(same)), pa.array(keys[same]), portion.ids.take(pa.array(places)).combine_chunks(), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["query", "key", "id", "score"])

    schema = f"query {query_type}, key long, id {df.schema[id_col].dataType.simpleString()}, score long"
    hits = matched.mapInArrow(rank, schema)
    ranked = best_rows(hits, ["query", "key"], [F.col("score").desc(), F.col("id").asc_nulls_last()], most)
    return ranked.select("query", "rank", "id", "score")


def rank_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(documents, "doc_id", "text", benchmark, "item_id", "text").select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )
