"""Maximum-entropy language model with hashed context features and word classes.

The probability of a token is that of its class in its context times that of
the token among the class in the same context. Both come from softmaxes over
the summed weights of the context's features: the word before, the classes of
the two words before, and as a skip feature the word two places before, all
hashed into one weight table.
A choice among many classes or words is a tree of small softmaxes, so that a
token costs a few short rows of weights instead of a weight for each class.
Without known features each softmax gives the shares of the smoothed counts.

Counts and weights are learned from the whole training corpus. Frequent words,
up to a fixed number, travel to every task with their counts and places in the
tree. All other words form one class, whose leaves are groups of words by hash;
within a group a word has its share of the counts, which are joined to the
texts that have them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import WHITESPACE, Texts, expand_texts, fold, row_sums, slices, span_hashes, stored

# The token that ends every text.
END = np.int64(1)
FEATURES = 3
# Children of a node in the tree of choices.
WIDTH = 16
# Tokens whose probabilities are computed together, so that they fit a core's cache.
STEP = 2048
# Rows of the weight table whose updates travel together.
BLOCK = 1024
# Bits for a place among the rows of one step.
PLACE_BITS = 24
# Weights stay so small that no sum of them makes a probability overflow.
LARGEST = 15.0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def rows_of(matrix: np.ndarray, index: np.ndarray) -> np.ndarray:
    """``matrix[index]`` for valid indexes; without a check of each one it takes a fraction of the time."""
    return np.take(matrix, index, axis=0, mode="clip")


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by the end token, and each text's range."""
    starts, ends, bounds = texts.spans(~WHITESPACE)
    words = span_hashes(texts.data, starts, ends).view(np.int64)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(texts) + 1)


def token_counts(training: DataFrame, text_col: str) -> DataFrame:
    """How often each token occurs in all texts: (``token``, ``n``)."""

    def make_worker():
        def count(rows: pa.RecordBatch, texts: Texts) -> dict:
            tokens, n = np.unique(tokens_of(texts)[0], return_counts=True)
            return {"token": tokens, "n": n.astype(np.int64)}

        return count

    counts = expand_texts(training.select(F.col(text_col).alias("text")), "text", "token long, n long", make_worker)
    return counts.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class WordTree:
    """The choices that lead to each leaf: first its class, then its place in the class.

    Leaves are the frequent tokens and, after them, the groups that share out
    all others. Row ``i`` of ``nodes`` and ``children`` has the steps to leaf
    ``i``; a node of -1 stands for none. ``shares`` has the logarithm of each
    child's share of its node's smoothed count, ``groups`` the smoothed count of
    each group.
    """

    nodes: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    groups: np.ndarray

    @classmethod
    def build(cls, classes: np.ndarray, order: np.ndarray, mass: np.ndarray, class_mass: np.ndarray, groups: np.ndarray) -> WordTree:
        """Cut the classes, and the tokens of each in the given order, into :data:`WIDTH` equal parts again and again."""
        shares = []

        def cut(mass: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            """Node and child of every member at each level."""
            levels = next(d for d in range(64) if WIDTH**d >= len(mass))
            path = []
            for level in range(levels):
                part = np.arange(len(mass)) // WIDTH ** (levels - 1 - level)
                path.append((len(shares) + part // WIDTH, part % WIDTH))
                shares.extend(np.bincount(part, mass, -(-(part[-1] + 1) // WIDTH) * WIDTH).reshape(-1, WIDTH))
            return path

        top = cut(class_mass)
        rare = len(class_mass) - 1
        leaf_classes = np.append(classes, np.full(len(groups), rare)).astype(np.int64)
        below = [(len(classes) + np.arange(len(groups)), cut(groups))]
        for own in range(rare):
            members = order[classes[order] == own]
            if len(members):
                below.append((members, cut(mass[members])))
        depth = len(top) + max(len(path) for _, path in below)
        nodes, children = np.full((len(leaf_classes), depth), -1, np.int32), np.zeros((len(leaf_classes), depth), np.int32)
        for level, (node, child) in enumerate(top):
            nodes[:, level], children[:, level] = node[leaf_classes], child[leaf_classes]
        for members, path in below:
            for level, (node, child) in enumerate(path, len(top)):
                nodes[members, level], children[members, level] = node, child
        shares = np.array(shares)
        # A child without words has no share; nodes without any are never met.
        with np.errstate(divide="ignore"):
            return cls(nodes, children, np.log(shares / np.maximum(shares.sum(1, keepdims=True), 1)).astype(np.float32), groups)

    def leaf(self, tokens: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The leaf of each token, given its index among the frequent ones or their number."""
        frequent = len(self.nodes) - len(self.groups)
        return np.where(index < frequent, index, frequent + tokens % len(self.groups))


@dataclass
class ClassModel:
    """Frequent tokens (sorted) with counts and classes, and the weights of the context features.

    The last class holds all other tokens. ``mass`` is the smoothed count of
    each class.
    """

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray
    weights: np.ndarray
    tree: WordTree | None = None

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        """Index of each token among the frequent ones, or their number for any other."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        place = np.searchsorted(self.tokens, tokens)
        place[place == len(self.tokens)] = 0
        return np.where(self.tokens[place] == tokens, place, len(self.tokens))

    def features(self, index: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hashes of the features of each token's context."""
        classes = np.append(self.classes, len(self.mass) - 1)[index].astype(np.int64)
        size = len(index)
        place = np.arange(size) - np.repeat(bounds[:-1], np.diff(bounds))
        # Nothing before a text: one more class and token.
        before, words = np.full((2, size), len(self.mass), np.uint64), np.full((2, size), len(self.tokens) + 1, np.uint64)
        for back in (1, 2):
            inside = place[back:] >= back
            before[back - 1, back:][inside] = classes[: size - back][inside]
            words[back - 1, back:][inside] = index[: size - back][inside]
        context = np.stack([words[0], before[0] * np.uint64(len(self.mass) + 1) + before[1], words[1]])
        context = context * np.uint64(FEATURES) + np.arange(FEATURES, dtype=np.uint64)[:, None]
        context *= _MIX
        return context ^ (context >> np.uint64(32))

    def rows(self, features: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Rows of the weight table for the features (columns of ``features``) at each node."""
        # The table's size is a power of 2.
        return (((features + nodes.astype(np.uint64)) * _MIX) >> np.uint64(65 - len(self.weights).bit_length())).astype(np.int64)

    def probabilities(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Probability of every child of each node, from the rows of the weight table."""
        scores = rows_of(self.tree.shares, nodes)
        for row in rows:
            scores += rows_of(self.weights, row)
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(WIDTH, np.float32))[:, None]
        return scores

    def steps(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices that lead to the leaves: the leaf's place, the node, and the child chosen there."""
        nodes = self.tree.nodes[leaves]
        places, levels = np.nonzero(nodes >= 0)
        return places, nodes[places, levels], self.tree.children[leaves[places], levels]

    def leaf_log10(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Log10 of each leaf's probability in the context whose features are the same column of ``features``."""
        places, nodes, children = self.steps(leaves)
        chosen = self.probabilities(self.rows(features[:, places], nodes), nodes)[np.arange(len(nodes)), children]
        return np.bincount(places, np.log10(np.maximum(chosen, 1e-30)), len(leaves))

    def learn(self, texts: Texts, rate: float) -> None:
        """One pass of gradient steps over the texts."""
        tokens, bounds = tokens_of(texts)
        index = self.look_up(tokens)
        features, leaves = self.features(index, bounds), self.tree.leaf(tokens, index)
        for start in range(0, len(tokens), STEP):
            part = slice(start, start + STEP)
            places, nodes, children = self.steps(leaves[part])
            rows = self.rows(features[:, part][:, places], nodes)
            error = self.probabilities(rows, nodes)
            error[np.arange(len(children)), children] -= 1
            error *= rate
            # Row and place in one number, which sorts much faster than an index does.
            places = np.sort((rows.ravel() << PLACE_BITS) | np.arange(rows.size))
            sorted_rows, used = places >> PLACE_BITS, (places & ((1 << PLACE_BITS) - 1)) % len(nodes)
            first = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1]))
            size = np.diff(np.append(first, len(used)))
            change = rows_of(error, used[first])
            # Most rows occur once and need no sum.
            repeated = size > 1
            if repeated.any():
                again, size = used[np.repeat(repeated, size)], size[repeated]
                sums = np.add.reduceat(rows_of(error, again), np.cumsum(size) - size, axis=0)
                change[repeated] = sums / np.sqrt(size, dtype=np.float32)[:, None]
            changed = rows_of(self.weights, sorted_rows[first])
            changed -= change
            self.weights[sorted_rows[first]] = changed
        np.clip(self.weights, -LARGEST, LARGEST, out=self.weights)

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text, log10 of the leaves' probabilities divided by their smoothed counts, and the frequent tokens' part.

        Returns the first sum, the sum of log10(count + 1) over frequent
        tokens, each token's index, and each text's range of tokens.
        """
        tokens, bounds = tokens_of(texts)
        index = self.look_up(tokens)
        features, leaves = self.features(index, bounds), self.tree.leaf(tokens, index)
        counts = np.log10(self.counts + 1.0)
        known, context = np.append(counts, 0.0)[index], -np.append(counts, np.log10(self.tree.groups))[leaves]
        for start in range(0, len(tokens), STEP):
            part = slice(start, start + STEP)
            context[part] += self.leaf_log10(features[:, part], leaves[part])
        return row_sums(context, bounds), row_sums(known, bounds), index, bounds


def neighbour_counts(training: DataFrame, frequent: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each frequent token how often each of the ``marks`` stands within two places of it in a ``text``."""
    shared = training.sparkSession.sparkContext.broadcast((frequent, marks))

    def count(batches):
        frequent, marks = shared.value
        mark_of = np.full(len(frequent) + 1, -1)
        mark_of[np.searchsorted(frequent, marks)] = np.arange(len(marks))
        finder = ClassModel(frequent, frequent, frequent, frequent, frequent)
        total = np.zeros(len(frequent) * len(marks), np.int64)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                index = finder.look_up(tokens_of(texts)[0])
                mark = mark_of[index]
                pairs = []
                for back in (1, 2):
                    for token, near in ((index[back:], mark[:-back]), (index[:-back], mark[back:])):
                        both = (near >= 0) & (token < len(frequent))
                        pairs.append(token[both] * len(marks) + near[both])
                total += np.bincount(np.concatenate(pairs), minlength=len(total))
        found = np.flatnonzero(total)
        for start in range(0, len(found), 1 << 16):
            part = found[start : start + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"pair": part, "n": total[part]})

    found = training.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(frequent) * len(marks), np.float32)
    out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(len(frequent), len(marks))


def word_classes(neighbours: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Cluster tokens with similar neighbours (k-means on the unit sphere)."""
    points = np.sqrt(neighbours)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    centres = points[np.random.default_rng(5).choice(len(points), min(classes, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], first, axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return (points @ centres.T).argmax(1)


def fit_class_model(
    training: DataFrame,
    counts: DataFrame,
    id_col: str,
    text_col: str,
    frequent: int = 1 << 17,
    single: int = 24,
    classes: int = 64,
    shards: int = 6,
    least_tokens: int = 500_000,
    shard_tokens: int = 8_000_000,
    passes: int = 1,
    table_bits: int = 18,
) -> ClassModel:
    """Choose classes and learn the context weights.

    ``counts`` are those of the whole training corpus. The ``single`` most
    frequent tokens are classes by themselves. Weights are learned on all
    texts, ``passes`` times: each time each shard starts from the common weights and returns
    its update, and the mean of the updates is applied.
    There are ``shards``, more where these would exceed ``shard_tokens``, and
    fewer where they would have less than ``least_tokens``: an update is as large
    for a few texts as for many.
    The weight table has 2 ** ``table_bits`` rows.
    """
    top = counts.orderBy(F.desc("n"), "token").limit(frequent).toArrow()
    tokens, n = top.column("token").to_numpy(), top.column("n").to_numpy()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rare = float(totals[0] - n.sum() + totals[1] - len(n) + 1)
    order = np.argsort(tokens)
    rank = np.argsort(np.argsort(-n, kind="stable"))[order]
    tokens, n = tokens[order], n[order]
    parts = max(min(shards, 1 + int(totals[0] // least_tokens)), int(totals[0] // shard_tokens))
    texts = stored(training.select(F.col(text_col).alias("text")).repartition(parts), "language-model-texts")
    weights = np.zeros((1 << table_bits, WIDTH), np.float32)
    if not len(tokens):
        mass = np.append(np.ones(classes - 1), rare)
        return ClassModel(tokens, n, tokens, mass, weights, WordTree.build(tokens, tokens, n, mass, np.ones(1)))
    marks = tokens[np.sort(np.argsort(rank)[:classes])]
    neighbours = neighbour_counts(texts, tokens, marks)
    own = word_classes(neighbours, classes - 1 - single) + single
    own = np.where(rank < single, rank, own)
    mass = np.bincount(own, n + 1.0, classes)
    mass[-1] = rare
    # Like words stand side by side in the tree.
    alike = np.zeros(len(tokens), np.int64)
    for one in range(single, classes - 1):
        members = np.flatnonzero(own == one)
        if len(members) > classes:
            alike[members] = word_classes(neighbours[members], classes)
    # Every group has one more word, never seen, which must not outweigh the others.
    groups = np.ones(int(np.clip(rare / 64, 1, classes**2)))
    group = F.pmod("token", F.lit(len(groups)))
    for row in counts.groupBy(group.alias("group")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        groups[row.group] += row.n
    groups -= np.bincount(tokens % len(groups), n + 1.0, len(groups))
    tree = WordTree.build(own, np.lexsort((rank, alike)), n + 1.0, np.maximum(mass, 1), groups)
    model = ClassModel(tokens, n, own.astype(np.int16), np.maximum(mass, 1), weights, tree)
    for step in range(passes):
        model.weights += _mean_update(texts, model, rate=0.1 / (1 + step))
    return model


def _mean_update(training: DataFrame, model: ClassModel, rate: float) -> np.ndarray:
    """Mean change of each row of the weights after one pass over each partition, among those that changed it."""
    shared = training.sparkSession.sparkContext.broadcast(model)
    width = model.weights.shape[1]

    def learn(batches):
        start = shared.value
        own = replace(start, weights=start.weights.copy())
        for batch in batches:
            for _, texts in slices(batch, "text"):
                own.learn(texts, rate)
        own.weights -= start.weights
        for block in range(0, len(own.weights), BLOCK):
            update = own.weights[block : block + BLOCK]
            if update.any():
                yield pa.RecordBatch.from_pydict({"block": [block], "update": [update.tobytes()]})

    def average(batches):
        sums = {}
        for batch in batches:
            for block, update in zip(batch.column("block").to_pylist(), batch.column("update"), strict=True):
                update = np.frombuffer(update.as_buffer(), np.float32).reshape(-1, width)
                total, parts = sums.setdefault(block, (np.zeros_like(update), np.zeros(len(update), np.float32)))
                total += update
                parts += update.any(1)
        for block, (total, parts) in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "update": [(total / np.maximum(parts, 1)[:, None]).tobytes()]})

    schema = "block long, update binary"
    out = np.zeros_like(model.weights)
    for row in training.mapInArrow(learn, schema).repartition("block").mapInArrow(average, schema).toLocalIterator():
        out[row.block : row.block + BLOCK] = np.frombuffer(row.update, np.float32).reshape(-1, width)
    return out


def score_texts(df: DataFrame, id_col: str, text_col: str, model: ClassModel, counts: DataFrame) -> DataFrame:
    """For each row its ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text with its end token,
    ``base_score`` that of smoothed single-word counts. A null text counts as
    empty, which is the end token alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    key = df.schema[id_col].dataType.simpleString()
    schema = f"row long, id {key}, token long, times long, n_tokens long, n_known long, context double, known double"

    def make_worker():
        model = shared.value

        def score(rows: pa.RecordBatch, texts: Texts) -> dict:
            context, known, index, bounds = model.score(texts)
            rare = index == len(model.tokens)
            at = np.flatnonzero(rare)
            tokens = tokens_of(texts)[0][at]
            owner = np.searchsorted(bounds, at, "right") - 1
            order = np.lexsort((tokens, owner))
            tokens, owner = tokens[order], owner[order]
            first = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))[: len(tokens)])
            # A row for each text and one for each of its rare tokens; the former's token matters to no sum.
            size, more = len(texts), len(first)
            source = pa.array(np.append(np.arange(size), owner[first]))

            def per_text(values, kind):
                return np.append(values.astype(kind), np.zeros(more, kind))

            return {
                "row": rows.column("row").take(source),
                "id": rows.column("id").take(source),
                "token": np.append(rows.column("row").to_numpy(), tokens[first]),
                "times": np.append(np.zeros(size, np.int64), np.diff(np.append(first, len(tokens)))),
                "n_tokens": per_text(np.diff(bounds), np.int64),
                "n_known": per_text(np.diff(bounds) - row_sums(rare, bounds), np.int64),
                "context": per_text(context, np.float64),
                "known": per_text(known, np.float64),
            }

        return score

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = expand_texts(rows, "text", schema, make_worker).join(counts, "token", "left")
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    sums = parts.groupBy("row", "id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, times).otherwise(0)).alias("n_known"),
        F.sum("context").alias("context"),
        F.sum(F.col("known") + times * F.log10(n + 1.0)).alias("counted"),
    )
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    base = float(np.log10(totals.n + totals.kinds + 1))
    return sums.select(
        "id",
        "n_tokens",
        "n_known",
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("counted") + F.col("context")).alias("score"),
    )


def document_scores(documents: DataFrame) -> DataFrame:
    """Probability of every document under a model of six of seven folds."""
    held_out = fold("doc_id", 7) == 2
    training = documents.where(~held_out).select("doc_id", "text")
    counts = stored(token_counts(training, "text"), "token-counts")
    model = fit_class_model(training, counts, "doc_id", "text")
    scored = score_texts(documents.select("doc_id", "text"), "doc_id", "text", model, counts)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", fold("doc_id", 7).eqNullSafe(2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
