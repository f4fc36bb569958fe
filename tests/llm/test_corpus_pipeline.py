import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"] for r in docs.collect()}
    result = corpus_pipeline.run(spark, f"{data_dir}/{name}")
    assert result.columns == [*columns, "shard", "slot"]
    ids = {r["doc_id"] for r in result.collect()}
    assert ids and ids < before


def test_copies_with_a_tenth_replaced_are_near_copies(spark, documents):
    words = [f"w{i}" for i in range(1000)]
    texts = [words, words[:400] + [f"new{i}" for i in range(100)] + words[500:], words[:400] + [f"more{i}" for i in range(120)] + words[520:]]
    docs = documents([(i, " ".join(t), "s") for i, t in enumerate(texts)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_stages_take_an_empty_table(spark, data_dir, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), f"{data_dir}/sf0.001").count() == 0
