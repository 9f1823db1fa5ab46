"""The corpus pipeline from stored documents to tokens."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_root):
    source = str(data_root / "odd")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    ids = {r.doc_id for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        columns = documents.columns
        documents = corpus_pipeline.stored(stage(spark, documents, source), "pipeline-test")
        left = {r.doc_id for r in documents.select("doc_id").collect()}
        assert left <= ids and len(left) > len(ids) / 2, name
        if name != "tokens":
            assert documents.columns == columns
        ids = left
    assert documents.where("n_tokens <> size(token_ids)").count() == 0


def test_stages_take_empty_tables(spark, data_root):
    source = str(data_root / "odd")
    documents = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, source).count() == 0, name


def test_stages_leave_columns_named_like_their_results(spark, data_root):
    source = str(data_root / "odd")
    own = {"score": F.concat(F.lit("s"), "doc_id"), "predicted": F.lit("p"), "group_size": F.lit(77), "kept": F.lit("k"), "row": F.col("doc_id"), "component_id": F.lit(5)}
    documents = spark.read.parquet(f"{source}/documents.parquet").withColumns(own)
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, documents, source)
        assert left.schema == documents.schema or left.columns == documents.columns, name
        assert left.count() > 0 and left.exceptAll(documents).isEmpty(), name


def test_each_stage_drops_its_own_rows(spark, data_root):
    source = str(data_root / "odd")
    passage = next(r.text for r in spark.read.parquet(f"{source}/benchmark.parquet").collect() if r.text)
    # Made-up texts: a copy but for white space, a near copy, and a benchmark passage inside another text.
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), "  ".join(words), " ".join([*words[:-1], "other"]), f"Some words before. {passage} And after.", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)

    def left(name):
        return {r.doc_id for r in stages[name](spark, documents, source).collect()}

    assert left("exact copies") == {1, 2, 3, 4}
    assert left("near copies") >= {0, 3, 4} and 1 not in left("near copies")
    assert left("benchmark passages") == {0, 1, 2, 4}
