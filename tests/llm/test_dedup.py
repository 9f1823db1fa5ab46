"""Exact, near and line deduplication against plain single-machine versions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from erpmart.llm import exact_dedup, line_dedup, near_copies
from erpmart.llm.components import connected_components

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\v\f\r"


def key(line):
    return line.strip(BLANKS).translate(ASCII_LOWER)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(str(data_root / "odd" / "documents.parquet")).select("doc_id", "text")


def test_exact_copies(documents):
    groups = defaultdict(list)
    for r in documents.collect():
        groups[re.sub(f"[{BLANKS}]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    expected = set()
    for text, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected |= {(doc, keep, len(members), doc == keep, digest) for _, doc in members}
    assert {tuple(r) for r in exact_dedup.document_copies(documents).collect()} == expected


def test_exact_copies_of_odd_rows(odd_rows, no_rows):
    marked = exact_dedup.mark_copies(odd_rows, "doc_id", "text").collect()
    assert len(marked) == odd_rows.count()
    kept = [r for r in marked if r.kept]
    assert len({r.text_sha256 for r in kept}) == len(kept) == len({r.text_sha256 for r in marked})
    # Of the blank texts the longest stays; of the equal rows with one id only one does.
    assert {r.doc_id for r in kept} == {3, 4, 6, 7, None, 9} and len(kept) == 6
    assert exact_dedup.mark_copies(no_rows, "doc_id", "text").count() == 0


def test_exact_copies_across_runs(spark, scratch):
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "id long, text string")
    later = spark.createDataFrame([(1, "ab"), (2, "c"), (3, "d")], "id long, text string")
    exact_dedup.mark_copies(first, "id", "text", scratch)
    marked = {r.id: (r.keep_id, r.group_size) for r in exact_dedup.mark_copies(later, "id", "text", scratch).collect()}
    assert marked == {5: (5, 2), 1: (5, 2), 6: (2, 2), 2: (2, 2), 3: (3, 1)}


def plain_fingerprint(text, shingle):
    words = (text or "").translate(ASCII_LOWER).encode().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(documents):
    found = {r.doc_id: r for r in near_copies.group_near_copies(documents, "doc_id", "text", 3, 2).collect()}
    ids = sorted(found)
    texts = {r.doc_id: r.text for r in documents.collect()}
    codes = np.array([plain_fingerprint(texts[i], 3) for i in ids], np.uint64)
    assert [found[i].fingerprint for i in ids] == [f"{c:016x}" for c in codes.tolist()]
    component = np.arange(len(ids))
    for a in range(len(ids)):
        for b in np.flatnonzero(np.bitwise_count(codes ^ codes[a]) <= 2):
            component[component == component[b]] = component[a]
    smallest = {c: ids[int(np.flatnonzero(component == c)[0])] for c in set(component.tolist())}
    assert [found[i].component_id for i in ids] == [smallest[c] for c in component.tolist()]


def test_near_copies_of_odd_rows(odd_rows, no_rows):
    found = near_copies.group_near_copies(odd_rows, "doc_id", "text").collect()
    assert len(found) == odd_rows.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}
    assert near_copies.group_near_copies(no_rows, "doc_id", "text").count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_index_finds_the_groups_of_all_pairs(distance):
    random = np.random.default_rng(distance)
    centres = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres ^ (np.uint64(1) << random.integers(0, 64, 12, dtype=np.uint64)) for _ in range(40)]))
    bucket = (codes & np.uint64(1)).astype(np.int64)
    left, right = near_copies.spanning_links(bucket, codes, distance)
    groups = {c: c for c in codes.tolist()}
    plain = dict(groups)
    for links, of in ((zip(left.tolist(), right.tolist(), strict=True), groups), (_pairs(codes, bucket, distance), plain)):
        for a, b in links:
            old, new = of[b], of[a]
            for c in of:
                if of[c] == old:
                    of[c] = new
    assert len(left) < len(codes)
    assert {frozenset(c for c in groups if groups[c] == g) for g in set(groups.values())} == {
        frozenset(c for c in plain if plain[c] == g) for g in set(plain.values())
    }


def _pairs(codes, bucket, distance):
    for i in range(len(codes)):
        near = np.flatnonzero((np.bitwise_count(codes ^ codes[i]) <= distance) & (bucket == bucket[i]))
        yield from ((int(codes[i]), int(codes[j])) for j in near if j > i)


def test_components_of_paths_stars_and_loops(spark):
    # A long path, a star, a loop and a self link.
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(10, 30)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "`left` long, `right` long")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(10, 30)]} | {1: 1, 2: 1, 3: 1}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def plain_lines(rows, least):
    counts = Counter()
    for r in rows:
        counts.update({key(line) for line in (r.text or "").split("\n")} - {""})
    out = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [line for line in lines if key(line) == "" or counts[key(line)] < least]
        out.append((r.doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_common_lines(documents, odd_rows, no_rows):
    for rows, least in ((documents, 10), (odd_rows, 2), (no_rows, 2)):
        found = line_dedup.documents_without_common_lines(rows, least)
        assert sorted([tuple(r) for r in found.collect()], key=str) == plain_lines(rows.collect(), least)


def test_counts_and_filters_are_reversible(spark):
    old = spark.createDataFrame([(1, "a\nb"), (2, "A \nc"), (3, "b\na")], "id long, text string")
    new = spark.createDataFrame([(4, "c\nd"), (5, "c")], "id long, text string")
    before = line_dedup.change_counts(None, added=old)
    after = line_dedup.change_counts(before, added=new)
    restored = line_dedup.change_counts(after, deleted=new)

    def as_dict(df):
        return {r.key: r.documents for r in df.collect()}

    assert as_dict(restored) == as_dict(before) != as_dict(after)
    common = [df.where("documents >= 2").select("key") for df in (before, after)]
    filters = line_dedup.build_filters(common[0], 4)
    grown = line_dedup.change_filters(filters, common[0], common[1], 4)
    shrunk = line_dedup.change_filters(grown, common[1], common[0], 4)
    for state, keys in ((grown, common[1]), (shrunk, common[0])):
        passed = {r.key for r in line_dedup.candidate_lines(old.union(new), "id", "text", state, 4).collect()}
        assert passed >= {r.key for r in keys.collect()}
    # A key that no longer counts as common has left the filter.
    gone = {r.key for r in common[1].collect()} - {r.key for r in common[0].collect()}
    assert gone and not gone & passed


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 3000)
    table = line_dedup.CuckooFilter.sized_for(3000).insert(keys)
    assert table.contains(keys).all()
    table.delete(keys[:1500])
    assert table.contains(keys[1500:]).all() and table.contains(keys[:1500]).mean() < 0.01
