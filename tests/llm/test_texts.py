"""Main text, tokens, benchmark passages and the language model against plain versions."""

import base64
import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from erpmart.llm import decontamination, language_model, main_text, tokens
from erpmart.llm.texts import Texts, span_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Shared helpers ---------------------------------------------------------------------
def test_spans_stay_inside_texts():
    texts = Texts.of(pa.array(["ab c", None, "", "d", " e f"]).slice(0))
    starts, ends, bounds = texts.spans(~np.isin(np.arange(256), [0x20]))
    words = [bytes(texts.data[a:b]).decode() for a, b in zip(starts, ends, strict=True)]
    assert words == ["ab", "c", "d", "e", "f"] and np.diff(bounds).tolist() == [2, 0, 0, 1, 2]


def test_equal_spans_have_equal_hashes_anywhere():
    texts = Texts.of(pa.array(["xx Word word", "word", "wore"]))
    starts, ends, _ = texts.spans(~np.isin(np.arange(256), [0x20]))
    hashes = span_hashes(texts.data, starts, ends).tolist()
    assert hashes[1] == hashes[2] == hashes[3] and len(set(hashes)) == 3


# Main text ---------------------------------------------------------------------------
def test_page_without_its_surroundings():
    # Made-up page with an unclosed paragraph, a tag inside a script and character references.
    html = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
    <nav><ul><li>Home<li>News</ul></nav><div class="ad top">Buy</div><main><h1>Fish &amp; chips</h1>
    <p>One <b>two</b><br>three&nbsp;&eacute;<p>four<div id="comments"><p>First!</p></div><ul><li>a<li>b</ul></main>
    <form>Name <input></form><footer>&copy; x</footer></body></html>"""
    assert [text for _, text in main_text.page_blocks(html)] == ["Fish & chips", "One two three é", "four", "a", "b"]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="no-sidebar"><nav>Menu</nav><article><h1>Title</h1><p>{0}</p></article><div class="comments"><p>First!</p></div></body>',
        '<body><form class="search"><div class="menu">Home</div><main><h1>Title</h1><p>{0}</p></main></form></body>',
        '<body>Hi<article class="post comments-open"><h1>Title</h1><p>{0}</p><section class="comments"><article>First!</article></section></article></body>',
    ],
)
def test_misleading_names_leave_the_article(page):
    # Made-up pages whose body, form or article carries the name of another part.
    story = "A long story. " * 9
    texts = [text for _, text in main_text.page_blocks(page.format(story))]
    assert texts[-2:] == ["Title", story.strip()] and "First!" not in texts and "Home" not in texts


def test_deep_pages_take_linear_time():
    page = "<div class=a>x" * 40_000
    start = time.perf_counter()
    blocks = main_text.page_blocks(page)
    assert len(blocks) == 40_000 and max(len(style) for style, _ in blocks) == 16
    assert time.perf_counter() - start < 5


def test_repeated_branch_of_a_site_is_cut(spark):
    # Every page of the first host repeats one sentence in an element without a telling name.
    page = "<body><div class=x7>Same words everywhere</div><article><p>Story {0} of {0}</p></article></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(99, "http://b.example/", page.format(99)), (100, None, None)]
    found = {r.page_id: r for r in main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Story 3 of 3" and found[3].n_chars == len("Story 3 of 3")
    assert found[99].text == "Same words everywhere\n\nStory 99 of 99"
    assert (found[100].text, found[100].n_chars) == ("", 0) and len(found) == 14


def test_copies_of_a_page_are_no_template(spark):
    # Made-up hosts: one holds a single article ten times, the other mostly copies of one page.
    page = "<body><div class=x7>Same words everywhere</div><article><p>Story {0} of {0}</p></article></body>"
    rows = [(i, f"http://a.example/{i}", page.format(0)) for i in range(10)]
    rows += [(100 + i, f"http://b.example/{i}", page.format(max(0, i - 60))) for i in range(80)]
    found = {r.page_id: r.text for r in main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("Story 0 of 0" in found[i] for i in range(10))
    assert all(found[100 + i] == "Story {0} of {0}".format(max(0, i - 60)) for i in range(80))


def test_stored_pages(spark, data_root):
    pages = spark.read.parquet(str(data_root / "odd" / "pages.parquet"))
    found = main_text.page_texts(pages)
    assert found.count() == pages.count() and main_text.page_texts(pages.limit(0)).count() == 0
    assert found.where(F.col("text").rlike("<|©") | (F.length("text") != F.col("n_chars"))).count() == 0


# Tokens ------------------------------------------------------------------------------
@pytest.fixture(scope="module")
def reference_encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_reference_encoding(reference_encoding):
    pick = random.Random(4)
    parts = [*"ab é\n\t  '’12½٣\x85\x1c\x0b\r​漢😀.!", "<|endoftext|>", "'ll", " ", " the", "  "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(5000)] + ["x" * 50_000]
    tokenizer = tokens.ByteTokenizer(tokens.default_vocabulary())
    ids, bounds = tokenizer.encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        own = ids[a:b]
        assert own.tolist() == reference_encoding.encode_ordinary(text)
        assert tokenizer.decode(own) == text.encode()


def test_private_characters_after_a_space_survive(reference_encoding):
    # Made-up text with characters that icon fonts use.
    texts = ["a \ue000b", "\ue000b", "b \ue000", "\ue000 \ue000\ue000  \ue000", "b", "a b"]
    tokenizer = tokens.ByteTokenizer(tokens.default_vocabulary())
    ids, bounds = tokenizer.encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert tokenizer.decode(ids[a:b]) == text.encode()
        assert ids[a:b].tolist() == reference_encoding.encode_ordinary(text)


def test_offsets_point_at_characters():
    tokenizer = tokens.ByteTokenizer(tokens.default_vocabulary())
    text = "a 漢字 😀 b"
    ids, _ = tokenizer.encode([text])
    starts = tokenizer.starts(ids)
    assert starts[0] == 0 and (np.diff(starts) >= 0).all() and text[starts[-1] :] == " b"


def test_odd_rows_survive_the_round_trip(odd_rows, no_rows):
    vocabulary = tokens.default_vocabulary()
    encoded = tokens.encode_texts(odd_rows, "text", vocabulary)
    assert all(r.decoded == (r.text or "") for r in tokens.decode_tokens(encoded, "token_ids", vocabulary).collect())
    digests = tokens.round_trip_digests(odd_rows, vocabulary).collect()
    texts = Counter(hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_rows.collect())
    assert Counter(r.decoded_sha256 for r in digests) == texts
    assert tokens.round_trip_digests(no_rows, vocabulary).count() == 0


# Benchmark passages ------------------------------------------------------------------
def test_passages_with_replaced_words(spark, odd_rows, no_rows):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    item = pick.choices(words, k=30)
    changed = list(item)
    changed[7], changed[18] = "other", "words"

    def noise():
        return pick.choices(words, k=60)

    rows = [
        (1, " ".join(noise() + item + noise())),
        (2, " ".join(noise() + [w.upper() + "," for w in changed])),
        (3, " ".join(noise() + item[:8] + noise())),
        (4, " ".join(noise())),
        (5, " ".join(item[:13])),
    ]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, ""), (13, "too short")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    # A filter of two cells lets nearly every seed pass; the result must not change.
    for cells in (1 << 20, 2):
        found = decontamination.find_passages(documents, "doc_id", "text", benchmark, filter_cells=cells).collect()
        assert {(r.id, r.item) for r in found} == {(1, 10), (2, 10), (5, 10)}
    assert {r.id: r.matched_words for r in found} == {1: 30, 2: 28, 5: 13}
    for empty in (no_rows, odd_rows):
        assert decontamination.contaminated_documents(empty, benchmark).count() == 0
    assert decontamination.contaminated_documents(documents, benchmark.limit(0)).count() == 0


def best_agreement(text, item, window=13):
    """Share of agreeing words in the best pair of windows, by trying all of them."""
    size = min(window, len(item))
    pairs = ((i, j) for i in range(len(text) - size + 1) for j in range(len(item) - size + 1))
    agreeing = (sum(a == b for a, b in zip(text[i : i + size], item[j : j + size], strict=True)) for i, j in pairs)
    return max(agreeing, default=0) / max(1, size)


def test_passages_equal_a_search_of_all_windows(spark):
    pick = random.Random(5)
    # Few different words, so that many windows agree in part by chance.
    items = {n: pick.choices("abcdefghijkl", k=n) for n in range(1, 31)}
    texts = {}
    for number in range(240):
        passage = list(items[number % 30 + 1])
        for place in pick.sample(range(len(passage)), min(len(passage), pick.randrange(5))):
            passage[place] = "other"
        texts[number] = pick.choices("abcdefghijkl", k=pick.randrange(12)) + passage + pick.choices("mnopq", k=pick.randrange(5))
    expected = {(t, i): best_agreement(text, item) for t, text in texts.items() for i, item in items.items()}
    expected = {pair: share for pair, share in expected.items() if share >= 0.8}
    tables = [spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], "key long, text string") for rows in (texts, items)]
    found = decontamination.find_passages(tables[0], "key", "text", tables[1], "key").collect()
    assert {(r.id, r.item): pytest.approx(r.similarity) for r in found} == expected and len(found) == len(expected)
    long_items = decontamination.find_passages(tables[0], "key", "text", tables[1], "key", least_words=5).collect()
    assert {(r.id, r.item) for r in long_items} == {pair for pair in expected if pair[1] >= 5}


def test_texts_that_repeat_one_word(spark):
    # Made up: a million equal words against an item that repeats the word too.
    rows = spark.createDataFrame([(1, "ha " * 1_000_000), (2, "ha " * 12)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "ha " * 200)], "item_id long, text string")
    assert [(r.doc_id, r.similarity) for r in decontamination.contaminated_documents(rows, benchmark).collect()] == [(1, 1.0)]


# Language model ------------------------------------------------------------------------
def test_language_model_counts_and_gain(spark, data_root):
    documents = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    found = {r.doc_id: r for r in language_model.document_scores(documents).collect()}
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    texts = {r.doc_id: [*(r.text or "").encode().translate(lower).split(), None] for r in documents.collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in texts.items() if i not in held_out for w in words)
    total = sum(counts.values())
    assert found.keys() == texts.keys()
    for i, words in texts.items():
        row = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held_out, len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words) and row.base_score == pytest.approx(base)
    assert sum(found[i].score for i in held_out) > sum(found[i].base_score for i in held_out)


def test_next_token_probabilities_sum_to_one(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["a b a b c", "a b", "c d e", ""] * 5)], "doc_id long, text string")
    counts = language_model.token_counts(rows, "text")
    model = language_model.fit_class_model(rows, counts, "doc_id", "text", frequent=4, single=2, classes=5, shards=2, table_bits=10)
    # After "a" any known word may follow, the end, or one word never seen.
    ends = spark.createDataFrame([(i, f"a {w}") for i, w in enumerate(["a", "b", "c", "d", "e", "unseen", "b b"])], "doc_id long, text string")
    found = {r.id: r.score for r in language_model.score_texts(ends, "doc_id", "text", model, counts).collect()}
    assert all(math.isfinite(s) and s < 0 for s in found.values())
    index, bounds = np.array([0]), np.array([0, 1])
    features = model.features(index, bounds)
    leaves = np.arange(len(model.tree.nodes))
    chances = 10 ** model.leaf_log10(np.repeat(features, len(leaves), 1), leaves)
    assert len(leaves) == 5 and chances.sum() == pytest.approx(1)
    # Within a leaf each word has its share of the counts, so all words together have the leaf's chance.
    own = np.append(model.counts + 1.0, model.tree.groups)
    base = {t: chances[i] / own[i] for i, t in enumerate(model.tokens.tolist())}
    words = {r.token: r.n + 1 for r in counts.collect()} | {None: 1}
    assert sum(n * base.get(t, chances[-1] / own[-1]) for t, n in words.items()) == pytest.approx(1)
    inside = np.bincount(model.classes, model.counts + 1.0, 5)[:-1]
    assert np.allclose(inside[inside > 0], model.mass[:-1][inside > 0])
    known = {r.token: r.n for r in counts.collect()}
    rare = sum(n + 1 for t, n in known.items() if t not in set(model.tokens.tolist())) + 1
    assert model.mass[-1] == rare


def test_words_are_learned_from_the_context_in_every_text(spark):
    # Made-up texts: each has two words of its own, equally frequent, one always after the other.
    size = 4000
    texts = spark.createDataFrame([(i, f"a{i} b{i} " * 4) for i in range(size)], "doc_id long, text string").repartition(4)
    counts = language_model.token_counts(texts, "text")
    model = language_model.fit_class_model(texts, counts, "doc_id", "text", passes=2)
    pairs = [(i, f"a{i} b{i}") for i in range(size)] + [(size + i, f"a{i} b{(i + 7) % size}") for i in range(size)]
    ends = spark.createDataFrame(pairs, "doc_id long, text string")
    found = {r.id: r.score for r in language_model.score_texts(ends, "doc_id", "text", model, counts).collect()}
    assert sum(found[i] > found[size + i] for i in range(size)) > 0.95 * size


def test_language_model_of_odd_rows(odd_rows, no_rows):
    found = language_model.document_scores(odd_rows.drop("row")).collect()
    assert len(found) == odd_rows.count() and all(r.score <= 0 for r in found)
    assert language_model.document_scores(no_rows).count() == 0
