"""Language, toxicity and quality models: held-out accuracy, exact distributions and odd input."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from erpmart.llm import jobs, language_id, quality, toxicity
from erpmart.llm.texts import Texts


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {n: spark.read.parquet(str(data_root / "sf0.01" / f"{n}.parquet")) for n in ("documents", "labels")}


def held_out_share(found, truth, name, predicted):
    rows = found.where("held_out").join(truth.select("doc_id", name), "doc_id").where(F.col(name).isNotNull())
    right, total = rows.agg(F.count_if(F.col(name) == F.col(predicted)), F.count("*")).first()
    return right / total


def test_languages_of_held_out_documents(spark, data_root, tables):
    found = jobs.identify_languages(spark, str(data_root / "sf0.01"))
    assert found.count() == tables["documents"].count()
    assert held_out_share(found, tables["documents"], "lang", "lang_pred") > 0.98


def test_quality_of_held_out_documents(spark, data_root, tables):
    found = jobs.score_line_quality(spark, str(data_root / "sf0.01"))
    assert held_out_share(found, tables["labels"], "quality", "predicted") > 0.95


def test_toxicity_of_held_out_documents(spark, data_root, tables):
    found = jobs.score_toxicity(spark, str(data_root / "sf0.01"))
    rows = found.where("held_out").join(tables["labels"], "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert counts.get((0, 1), 0) <= 2
    assert counts[1, 1] > 2 * counts.get((1, 0), 0)


def test_context_trees_give_proper_distributions():
    texts = ["abab", "abac", "xyz xyz", "é"]
    trees = _trees(texts, ["a", "a", "b", "b"])
    probabilities = np.exp2(-trees.bits.astype(float)).reshape(-1, language_id.SYMBOLS, 2).sum(1)
    assert np.allclose(probabilities, 1, atol=1e-4)


def test_code_length_is_the_sum_over_single_bytes():
    trees = _trees(["abab cd", "abac", "xyz xyz"], ["a", "a", "b"])
    for text in ("aba", "q", "xyz aba"):
        whole = trees.code_lengths(Texts.of(pa.array([text])))[0]
        context, symbols = language_id.contexts_and_symbols(Texts.of(pa.array([text])))
        single = sum(trees.bits[trees.row_of_context[c] * language_id.SYMBOLS + s] for c, s in zip(context, symbols, strict=True))
        assert np.allclose(whole, single)


def _trees(texts, labels):
    rows = {}
    for text, label in zip(texts, labels, strict=True):
        context, symbols = language_id.contexts_and_symbols(Texts.of(pa.array([text])))
        for gram in (context * language_id.SYMBOLS + symbols).tolist():
            rows[label, gram] = rows.get((label, gram), 0) + 1
    keys = list(rows)
    return language_id.ContextTrees.build(
        np.array([k[0] for k in keys]), np.array([k[1] for k in keys]), np.array([rows[k] for k in keys]), contexts=50, least=1
    )


def test_factorization_machine_equals_its_pairwise_sum():
    random = np.random.default_rng(0)
    words = ["you", "lot", "are", "fools"]
    hashes = toxicity.term_hashes(Texts.of(pa.array([" ".join(words)])))[0][:, 0]
    order = np.argsort(hashes)
    machine = toxicity.FactorizationMachine(hashes[order], 0.3, random.normal(size=4), random.normal(size=(4, 3)))
    place = {words[o]: i for i, o in enumerate(order)}
    for text in ("you lot", "FOOLS you are, you lot!", "nothing", ""):
        present = sorted({place[w] for w in text.lower().replace(",", "").replace("!", "").split() if w in place})
        logit = 0.3 + sum(machine.weights[i] for i in present)
        logit += sum(machine.factors[i] @ machine.factors[j] for i, j in itertools.combinations(present, 2))
        assert machine.score(Texts.of(pa.array([text])))[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_pair_of_harmless_words_is_learned():
    # Label 1 only where both words meet; single words say nothing.
    x = np.array([[1, 0], [0, 1], [1, 1], [0, 0]] * 50, np.float32)
    y = x[:, 0] * x[:, 1]
    machine = toxicity.train(np.arange(2, dtype=np.uint64), x, y, 0.0, factors=3, steps=800)
    logits = machine.bias + x[:4] @ machine.weights + x[:4].prod(1) * (machine.factors[0] @ machine.factors[1])
    assert (logits > 0).tolist() == [False, False, True, False]


def test_label_that_depends_on_a_pair_alone(spark):
    # Made up: a third of all texts has label 1, and so has a third of those with "green" or with "tail".
    # Either word alone tells nothing; both together always have label 1, as has "oaf".
    pick = np.random.default_rng(3)
    usual = [f"word{i}" for i in range(300)]
    rows = []
    for number in range(3000):
        kind = number % 9
        marks = (["green", "tail"], ["oaf"], ["oaf"], ["green"], ["tail"], ["green"], ["tail"], [], [])[kind]
        rows.append((number, " ".join(pick.permutation([*pick.choice(usual, 30), *marks])), int(kind < 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_machine(table.where("doc_id < 2000"), "text", "toxic", "doc_id")
    held_out = toxicity.score_texts(table.where("doc_id >= 2000"), machine, "text").collect()
    assert np.mean([r.predicted == r.toxic for r in held_out]) > 0.98


def test_each_telling_term_counts_alone():
    # Label 1 comes with all of six terms at once, label 0 with none.
    x = np.repeat([[1.0] * 6, [0.0] * 6], [20, 180], axis=0).astype(np.float32)
    rows, labels = toxicity.with_thinned_rows(x, x[:, 0])
    machine = toxicity.train(np.arange(6, dtype=np.uint64), rows, labels, -2.2, factors=3, steps=400)
    assert (machine.bias + machine.weights > 1).all() and machine.bias < -2


def test_equal_rows_are_merged_with_their_share():
    x = np.array([[1, 0], [1, 0], [1, 0], [0, 1]], np.float32)
    rows, labels, share = toxicity.distinct_rows(x, np.array([1, 1, 0, 0], np.float32))
    assert sorted(zip(rows.tolist(), labels, share, strict=True)) == [([0, 1], 0, 0.25), ([1, 0], 0, 0.25), ([1, 0], 1, 0.5)]


def test_line_field_equals_enumeration_of_all_labelings():
    random = np.random.default_rng(1)
    field = quality.LineField(random.normal(size=3 * quality.FEATURES + 1), random.normal(size=(2, 2)))
    bounds = np.array([0, 4, 5, 8])
    features = random.normal(size=(8, quality.FEATURES)).astype(np.float32)
    found = field.line_probabilities(features, bounds)
    evidence = quality.with_neighbours(features, bounds) @ field.weights
    for a, b in itertools.pairwise(bounds):
        weights = {}
        for labels in itertools.product((0, 1), repeat=b - a):
            total = sum(e for e, label in zip(evidence[a:b], labels, strict=True) if label)
            weights[labels] = np.exp(total + sum(field.transitions[p, q] for p, q in itertools.pairwise(labels)))
        for line in range(b - a):
            share = sum(w for labels, w in weights.items() if labels[line]) / sum(weights.values())
            assert found[a + line] == pytest.approx(share, rel=1e-4)


def test_line_features_split_texts_at_breaks():
    features, lengths, bounds = quality.line_features(Texts.of(pa.array(["ab\n\ncde", None, "x\n", "AAA AAA"])))
    assert np.diff(bounds).tolist() == [3, 1, 2, 1]
    assert lengths.tolist() == [2, 0, 3, 0, 1, 0, 7]
    assert features[-1, 0] == pytest.approx(6 / 7) and features[-1, 3] == pytest.approx(1 / 2)


def test_odd_rows_are_scored(spark, odd_rows, no_rows):
    trees = _trees(["abab", "xyz"], ["a", "b"])
    machine = toxicity.FactorizationMachine(np.zeros(0, np.uint64), -1.0, np.zeros(0), np.zeros((0, 2)))
    field = quality.LineField(np.zeros(3 * quality.FEATURES + 1), np.zeros((2, 2)))
    for rows in (odd_rows, no_rows):
        languages = language_id.identify_language(rows, trees, "text").collect()
        assert len(languages) == rows.count()
        assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in languages)
        for scored in (toxicity.score_texts(rows, machine, "text"), quality.score_quality(rows, field, "text")):
            found = scored.collect()
            assert len(found) == rows.count() and all(0 <= r.score <= 1 for r in found)


def test_models_without_labelled_rows(no_rows, odd_rows):
    empty = no_rows.select("doc_id", "text", F.lit(None).cast("int").alias("label"))
    assert language_id.fit_context_trees(empty, "text", "label", "doc_id") is None
    assert {r.lang_pred for r in language_id.identify_language(odd_rows, None, "text").collect()} == {"und"}
    machine = toxicity.fit_machine(empty, "text", "label", "doc_id")
    assert machine.score(Texts.of(pa.array(["x"])))[0] == pytest.approx(0.5)
    field = quality.fit_line_field(empty, "text", "label", "doc_id")
    assert field.score(Texts.of(pa.array(["x", ""]))).tolist() == [0.5, 0.5]
