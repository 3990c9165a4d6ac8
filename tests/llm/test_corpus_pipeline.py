"""The corpus pipeline on the small tables."""

import corpus_pipeline
from draftscope.sources.tables import read_table


def test_stages_hand_on_whole_documents(spark, odd_dir, scratch):
    docs = read_table(spark, odd_dir, "documents")
    columns = docs.dtypes
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.count() > 700
        assert docs.dtypes == columns or i == len(corpus_pipeline.STAGES) - 1
    assert docs.columns == ["doc_id", "tokens"]
