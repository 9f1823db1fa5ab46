"""Dense surrogate keys and latest-row selection."""

from pyspark.sql import functions as F

from erpmart.operators.keys import latest_per_key, with_dense_key, with_dense_key_by_id


def test_dense_key_is_binary_rank_under_any_partitioning(spark):
    # Made-up ids mixing case, digits and non-ASCII text to exercise binary order.
    ids = [f"K{i:04d}" for i in range(300)] + ["a", "B", "Z9", "é", "Ω", "k10", "k9", ""]
    df = spark.createDataFrame([(x,) for x in ids], "id string").repartition(7)
    for parts in (1, 3, 16):
        keyed = with_dense_key(df, "key", ["id"], partitions=parts).collect()
        got = sorted((r.key, r.id) for r in keyed)
        expected = list(enumerate(sorted(ids, key=lambda s: s.encode()), start=1))
        assert got == expected


def test_dense_key_nulls_last_and_ties_consecutive(spark):
    rows = [("a", "x"), ("a", None), ("a", "x"), (None, "y"), ("b", "z")]
    df = spark.createDataFrame(rows, "g string, v string")
    order = [F.col("g").asc_nulls_last(), F.col("v").asc_nulls_last()]
    keyed = sorted((r.k, r.g, r.v) for r in with_dense_key(df, "k", order).collect())
    assert [k for k, _, _ in keyed] == [1, 2, 3, 4, 5]
    assert [(g, v) for _, g, v in keyed] == [("a", "x"), ("a", "x"), ("a", None), ("b", "z"), (None, "y")]


def test_latest_per_key_null_date_ranks_highest(spark):
    rows = [("i", "E9", "2024-01-02"), ("i", "E10", "2024-01-02"), ("j", "E1", None), ("j", "E2", "2030-01-01")]
    df = spark.createDataFrame(rows, "k string, e string, d string").withColumn("d", F.to_date("d"))
    out = latest_per_key(df, ["k"], [F.col("d").desc_nulls_first(), F.col("e").desc()])
    assert sorted((r.k, r.e) for r in out.collect()) == [("i", "E9"), ("j", "E1")]


def test_repeated_and_missing_ids_keep_a_row_each(spark):
    rows = [("b", 1), ("b", 2), (None, 3), ("a", 4), (None, 5), ("c", 6)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(3)
    keyed = sorted(tuple(r) for r in with_dense_key_by_id(df, df.select("id"), "key", "id").collect())
    assert [k for k, _, _ in keyed] == [1, 2, 3, 4, 5, 6]
    assert [i for _, i, _ in keyed] == [None, None, "a", "b", "b", "c"] and {v for _, _, v in keyed} == {1, 2, 3, 4, 5, 6}
