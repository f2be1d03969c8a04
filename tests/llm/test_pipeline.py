"""The corpus pipeline over a small folder of made-up tables."""

import corpus_pipeline
from pyspark.sql import functions as F

from licita.llm import secret_scan
from tests.llm.rows import ODD_TEXTS, documents, sentence


def tables(spark, folder, texts, toxic):
    docs = documents(spark, texts, kept="clash", row="clash").withColumn("doc_id", F.expr("nullif(doc_id, 9)"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id is not null").select("doc_id", F.col("doc_id").isin(toxic).cast("int").alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_stages_drop_copies_and_toxic_texts_and_mask_secrets(spark, scratch):
    # Made-up words stand for insults, and the key is made up too.
    clean = [sentence(i, 150) for i in range(90)]
    toxic = [f"{sentence(i, 120)} vilgrox {sentence(i + 7, 2)} zubnakter so vilgroxes" for i in range(100, 130)]
    key = "password = Zq8xT3vLw0Rk5YpB7nJc"
    texts = [*ODD_TEXTS, *clean, *toxic, clean[0], clean[1] + " end", f"{sentence(999, 100)} {key}"]
    first = len(ODD_TEXTS) + len(clean) + 1
    docs = tables(spark, scratch, texts, list(range(first, first + len(toxic))))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), docs.schema)
        assert docs.columns == columns, name
    kept = [r.text for r in docs.collect()]
    assert len(kept) == len(clean) + 1
    assert not any("vilgrox" in t or key in t for t in kept)
    assert sum(secret_scan.MASK in t for t in kept) == 1
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.agg(F.sum("length")).first()[0] > 90 * 150
    assert packed.where("size(ids) = length").count() == packed.count()


def test_empty_documents(spark, scratch):
    tables(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
