"""The corpus pipeline over the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_shard_the_rest(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    result = corpus_pipeline.run(spark, sf0001)
    rows = result.select("doc_id", "shard", "slot").collect()
    assert result.columns == [*columns, "shard", "slot"]
    assert {r.doc_id for r in rows} < ids and len({(r.shard, r.slot) for r in rows}) == len(rows)
