import zlib

import pytest
from pyspark.sql import functions as F

from erpmart.llm.shards import Shard, document_shards, even_tree, with_shard, write_shards


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20000).withColumnRenamed("id", "doc_id")


def placed(df, tree):
    return {r.doc_id: r.shard for r in with_shard(df, "doc_id", tree).collect()}


def test_rows_follow_the_weights(keys):
    tree = [Shard(0, 0, 0, 1.0), Shard(1, 0, 1, 2.0), Shard(2, 1, 0, 1.0)]
    shards = list(placed(keys, tree).values())
    for number, share in enumerate([0.25, 0.5, 0.25]):
        assert shards.count(number) / len(shards) == pytest.approx(share, abs=0.02)


def test_new_region_takes_rows_only_into_itself(keys):
    before, after = placed(keys, even_tree(16)), placed(keys, even_tree(17))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {16}
    assert len(moved) / len(before) == pytest.approx(1 / 17, abs=0.01)


def test_changed_weight_moves_rows_only_through_its_own_subtree(keys):
    tree = even_tree(16)
    heavier = [Shard(s.number, s.region, s.rack, 2.0 if s.number == 5 else 1.0) for s in tree]
    before, after = placed(keys, tree), placed(keys, heavier)
    region = {s.number: s.region for s in tree}
    rack = {s.number: s.rack for s in tree}
    for k in before:
        if before[k] != after[k]:
            assert region[after[k]] == region[5]
            if region[before[k]] == region[5]:
                assert rack[after[k]] == rack[5]


def test_documents_get_gapless_slots_and_digests(odd_rows):
    rows = document_shards(odd_rows).collect()
    texts = [r.text for r in odd_rows.collect()]
    assert sorted((r["size"], r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts
    )
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id == 4}) == 1


def test_empty_table_and_empty_tree(no_rows):
    assert document_shards(no_rows).count() == 0
    with pytest.raises(ValueError):
        with_shard(no_rows, "doc_id", [])


def test_written_shards_hold_their_rows(spark, keys, scratch):
    write_shards(keys, "doc_id", even_tree(4), f"{scratch}/shards")
    stored = spark.read.parquet(f"{scratch}/shards")
    assert stored.exceptAll(with_shard(keys, "doc_id", even_tree(4))).count() == 0
    assert stored.count() == keys.count() and stored.select(F.count_distinct("shard")).first()[0] == 4
