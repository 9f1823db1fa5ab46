"""Ranked search against scores computed for every pair in plain Python."""

import math
import re
from collections import Counter

import pytest

from erpmart.llm import lexical_search
from erpmart.llm.lexical_search import rank_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_pair(documents, items, most=20):
    """(item, rank, document, score) with a score for each item and document."""
    counted = [(doc, Counter(terms(text)), len(terms(text))) for doc, text in documents]
    number, total = sum(n > 0 for _, _, n in counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, count, n in counted:
            if n:
                m = 100 - 25 + (25 * n * number) // total
                score = sum(
                    math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * ((1000000000 * count[t]) // (1000 * count[t] + 12 * m))
                    for t in terms(text)
                    if count[t]
                )
                if score > 0:
                    scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, i + 1, doc, -score) for i, (score, _, _, doc) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_scores_of_every_pair(spark, data_root):
    folder = f"{data_root}/odd"
    documents, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    expected = every_pair(
        [(r.doc_id, r.text) for r in documents.collect()], list({(r.item_id, r.text) for r in items.collect()})
    )
    assert found(rank_documents(documents, items)) == expected


def test_many_copies_long_queries_and_small_portions(spark, monkeypatch):
    # Made-up texts: 300 copies tie for the last places; one query has more than 64 terms.
    words = [f"w{i}é" for i in range(90)]
    documents = [(i, "Alpha beta w1é") for i in range(300)]
    documents += [(1000 + i, " ".join(words[i : i + 1 + i % 40])) for i in range(90)]
    items = [(1, "alpha ALPHA beta"), (2, " ".join(words)), (3, "unknown"), (4, None), (5, "w1é")]
    monkeypatch.setattr(lexical_search, "PORTION_TERMS", 50)
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    got = search(df, "doc_id", "text", asked, "item_id", "text", block_bytes=100)
    assert found(got.select("query", "rank", "id", "score")) == every_pair(documents, items)


def test_odd_rows_and_empty_tables(spark, odd_rows, no_rows):
    asked = spark.createDataFrame([(1, "quick fox"), (1, "quick fox"), (2, "")], "item_id int, text string")
    rows = found(rank_documents(odd_rows, asked))
    assert rows == every_pair([(r.doc_id, r.text) for r in odd_rows.collect()], [(1, "quick fox"), (2, "")])
    assert rank_documents(no_rows, asked).count() == 0
    assert rank_documents(odd_rows, asked.limit(0)).count() == 0


@pytest.mark.parametrize("key", ["a", None])
def test_ids_may_be_strings_or_missing(spark, key):
    df = spark.createDataFrame([(key, "one two"), ("b", "one two")], "doc_id string, text string")
    asked = spark.createDataFrame([("q", "one")], "item_id string, text string")
    rows = search(df, "doc_id", "text", asked, "item_id", "text").orderBy("rank").collect()
    assert [r.id for r in rows] == (["a", "b"] if key else ["b", None])
