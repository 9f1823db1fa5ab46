"""Hard negatives by threshold joins on inner products.

An anchor's hard negatives are rows of other labels that score nearly as high
as one of its positives, the best rows of its own label. Both are found by the
same join: all rows that score at least a threshold with a query. Thresholds
start high and are lowered, for the queries that still lack rows, until their
windows fill or reach their lower end.

The join keeps the rows of a task in an index of dimensions that leaves out
each row's leading dimensions as long as their norm is too small to lift any
query to its threshold. Partial scores are summed over the indexed dimensions,
and a pair is dropped once the norms of what remains can't bring it into the
query's window. The pairs left get their exact score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpmart.llm.ranking import best_rows
from erpmart.llm.texts import stored

# Rows and queries whose pairs are scored at once; their partial scores take 8 MB.
ROWS, QUERIES = 4_096, 256

# Dimensions whose products are added in one step.
STEP = 8

# Below this share of pairs still in reach, they are followed one by one.
FEW = 0.05

# First thresholds for positives, as shares of a vector's score with itself,
# and for negatives, as shares of the positive's score. The window's lower end comes last.
POSITIVE_THRESHOLDS = (0.7, 0.4)
NEGATIVE_THRESHOLDS = (0.95,)

# Scores are exact as long as they stay below 2**53.
HIGHEST = 2.0**53


@dataclass
class Anchors:
    """A block of anchors: their ids, labels and vectors, with codes that are equal for equal ids and labels."""

    ids: pa.Array
    labels: pa.Array
    vectors: np.ndarray

    def __post_init__(self):
        self.known_ids, self.known_labels = pc.unique(self.ids), pc.unique(self.labels)
        self.id_codes = codes(self.ids, self.known_ids)
        self.label_codes = codes(self.labels, self.known_labels)


@dataclass
class Windows:
    """Scores wanted between ``low`` and ``high`` with anchor ``anchor``.

    ``same`` tells whether rows of the anchor's own label are wanted or those of
    all others. ``tags`` are columns that the rows found carry along.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    tags: dict[str, pa.Array]


def codes(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Place of each value among the ``known`` ones, -1 for others."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - starts] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def norms_before(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's first 0, STEP, 2 * STEP, ... dimensions."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(squares, 1)], 1))


def windowed_pairs(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of all ``allowed`` pairs that score between the query's ``low`` and ``high``."""
    ours, theirs = norms_before(queries), norms_before(rows)
    # The most that a row's leading steps can give any query, as a share of its threshold.
    share = np.where(ours > 0, ours / np.where(low > 0, low, 1e-300)[:, None], 0).max(0, initial=0)
    left_out = np.count_nonzero(theirs * share < 1 - 1e-9, axis=1) - 1
    order = np.argsort(left_out, kind="stable")
    rows, theirs, left_out, allowed = rows[order], theirs[order], left_out[order], allowed[:, order]

    def in_reach(q, r, score, step):
        # All that is still missing from a pair's score lies in these leading steps.
        missing = np.maximum(step, left_out[r])
        most = ours[q, missing] * theirs[r, missing] * (1 + 1e-9) + 1e-6
        return (score + most >= low[q]) & (score - most <= high[q])

    every = np.arange(len(queries))[:, None], np.arange(len(rows))[None]
    score, pairs = np.zeros(allowed.shape), None
    for step in reversed(range(theirs.shape[1] - 1)):
        part = slice(step * STEP, (step + 1) * STEP)
        if pairs is None:
            listed = np.searchsorted(left_out, step, "right")
            score[:, :listed] += queries[:, part] @ rows[:listed, part].T
            open_ = allowed & in_reach(*every, score, step)
            if np.count_nonzero(open_) <= FEW * open_.size:
                pairs = np.nonzero(open_)
                score = score[pairs]
        else:
            q, r = pairs
            score += np.where(left_out[r] <= step, np.einsum("ij,ij->i", queries[q, part], rows[r, part]), 0)
            open_ = in_reach(q, r, score, step)
            pairs, score = (q[open_], r[open_]), score[open_]
    q, r = np.nonzero(open_) if pairs is None else pairs
    exact = np.concatenate([np.zeros(0), *[np.einsum("ij,ij->i", queries[q[i : i + 65536]], rows[r[i : i + 65536]]) for i in range(0, len(q), 65536)]])
    wanted = (exact >= low[q]) & (exact <= high[q])
    return q[wanted], order[r[wanted]], exact[wanted]


def best_of_each(q: np.ndarray, r: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of each query's ``most`` highest scores, equal ones in the order of ``r``."""
    order = np.lexsort((r, -score, q))
    first = np.searchsorted(q[order], q[order])
    return order[np.arange(len(order)) - first < most]


def threshold_join(rows: DataFrame, anchors: Anchors, windows: Windows, low: np.ndarray, window: np.ndarray, most: int) -> DataFrame:
    """Rows that score from ``low`` up in the windows numbered ``window``, at most the ``most`` best of each portion."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, windows, low, window))
    tags = windows.tags

    def join(batches):
        anchors, windows, low, window = shared.value
        for batch in batches:
            # In the order of ids, which decides between equal scores.
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending")]))
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                vectors = matrix(part.column("vector"), anchors.vectors.shape[1])
                ids, labels = codes(part.column("id"), anchors.known_ids), codes(part.column("label"), anchors.known_labels)
                for first in range(0, len(window), QUERIES):
                    chosen = window[first : first + QUERIES]
                    anchor = windows.anchor[chosen]
                    allowed = (anchors.label_codes[anchor][:, None] == labels) == windows.same
                    allowed &= anchors.id_codes[anchor][:, None] != ids
                    q, r, score = windowed_pairs(anchors.vectors[anchor], low[first : first + QUERIES], windows.high[chosen], vectors, allowed)
                    kept = best_of_each(q, r, score, most)
                    places = pa.array(chosen[q[kept]])
                    found = [places, part.column("id").take(pa.array(r[kept])), pa.array(score[kept].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays([*found, *[v.take(places) for v in windows.tags.values()]], ["window", "id", "score", *tags])

    kinds = {"id": rows.schema["id"].dataType.simpleString()}
    carried = "".join(f", {name} {kinds['id'] if name.endswith('id') else 'long'}" for name in tags)
    return rows.mapInArrow(join, f"window long, id {kinds['id']}, score long{carried}")


def fill_windows(rows: DataFrame, anchors: Anchors, windows: Windows, thresholds: list[np.ndarray], most: int) -> DataFrame:
    """The ``most`` best rows of each window, with their ``rank``; fewer where the window holds no more.

    The join runs once for each of ``thresholds`` and once for the windows'
    lower ends, each time for the windows that are not full yet.
    """
    found, missing = None, np.arange(len(windows.anchor))
    for threshold in [*thresholds, windows.low]:
        last = threshold is windows.low
        low = np.maximum(threshold, windows.low)[missing]
        hits = threshold_join(rows, anchors, windows, low, missing, most)
        hits = best_rows(hits, ["window"], [F.col("score").desc(), F.col("id").asc_nulls_last()], most)
        hits = stored(hits.withColumn("held", F.count("*").over(Window.partitionBy("window"))), "windows")
        full = hits.where(F.col("held") == most)
        found = (hits if last else full) if found is None else found.union(hits if last else full)
        if not last:
            missing = np.setdiff1d(missing, full.select("window").distinct().toArrow().column("window").to_numpy())
    return found.drop("held")


def hard_negatives(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    label_col: str,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    block: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in reach.

    Rows where ``anchor`` holds are the anchors. Positives are the other rows of
    the anchor's label with the highest inner products; negatives have another
    label and score between ``percent`` percent of the positive's score and all
    of it. Equal scores follow in the order of ids, a null id last. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id`` and both scores as whole numbers.

    Rows with a null label or vector take no part. Vectors should hold whole
    numbers; a shorter one counts as filled up with zeros. Rows that share the
    anchor's id count as the anchor itself. Anchors are taken in blocks of about
    ``block`` rows, which are what a task and the driver hold at once.
    """
    rows = df.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), anchor.alias("anchor")
    )
    rows = stored(rows, "vectors")
    width, count = rows.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    blocks = max(1, -(-count // block))
    asked = rows.where("anchor").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    found = None
    for number in range(blocks):
        part = asked.where(F.col("block") == number).toArrow().combine_chunks()
        ids, labels, vectors = (_one(part.column(c)) for c in ("id", "label", "vector"))
        anchors = Anchors(ids, labels, matrix(vectors, max(width or 0, 1)))
        hits = _mine(rows.drop("anchor"), anchors, positives, negatives, percent)
        found = hits if found is None else found.union(hits)
    return found


def _mine(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, percent: int) -> DataFrame:
    own = (anchors.vectors**2).sum(1)
    every = np.arange(len(own))
    windows = Windows(every, np.full(len(own), -HIGHEST), np.full(len(own), HIGHEST), True, {})
    best = fill_windows(rows, anchors, windows, [share * own for share in POSITIVE_THRESHOLDS], positives)
    # At most ``positives`` rows for each anchor of the block. Below a score of 0 no negative can be in reach.
    best = best.where("score >= 0").toArrow()
    anchor, score = best.column("window").to_numpy(), best.column("score").to_numpy()
    low, high = -(-percent * score // 100).astype(np.float64), score.astype(np.float64)
    tags = {"anchor_id": anchors.ids.take(pa.array(anchor)), "positive_id": _one(best.column("id")), "positive_score": pa.array(score)}
    windows = Windows(anchor, low, high, False, tags)
    found = fill_windows(rows, anchors, windows, [share * high for share in NEGATIVE_THRESHOLDS], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if one is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, a seventh of the labels being moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings.select("vec_id", label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives(rows, "vec_id", "vector", "label", F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))
