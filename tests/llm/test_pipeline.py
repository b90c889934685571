"""The pipeline's stages on tables with odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import mixing
from shopflow.llm.scratch import Scratch


def test_stages_keep_columns_and_stand_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    odd = docs.limit(3).unionByName(docs.limit(3)).select(F.lit(None).cast("long").alias("doc_id"), *docs.columns[1:])
    scratch = Scratch(spark, "test")
    docs = scratch.table(docs.unionByName(odd).withColumn("row", F.lit("x")).withColumn("hits", F.lit(None).cast("int")), "documents")
    empty = scratch.table(docs.where("false"), "empty")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = scratch.table(stage(spark, docs, odd_dir), f"out-{number}")
        assert scratch.table(stage(spark, empty, odd_dir), f"empty-{number}").count() == 0
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        docs = out
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert counts[4] == counts[5] > 0


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path):
    # invented texts in many files: the first half is repeated with other ids
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(20 + i))
    rows = [(i, text(i % 40), f"s{i % 2}") for i in range(80)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(24).write.parquet(path)
    docs, size = spark.read.parquet(path), "spark.sql.files.maxPartitionBytes"

    def split_anew(make):
        before = spark.conf.get(size)
        out = make()
        spark.conf.set(size, "4m")
        try:
            return out.collect()
        finally:
            spark.conf.set(size, before)

    kept = split_anew(lambda: corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert sorted(r.text for r in kept) == sorted(text(i) for i in range(40))
    mixed = split_anew(lambda: corpus_pipeline.mix_to_weights(spark, docs, ""))
    plan = lambda: sorted(map(tuple, mixing.words_taken(mixing.mix_sources(docs, Scratch(spark, "test"))).collect()))
    first = plan()
    words = {}
    for r in mixed:
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r[0]: r[5] for r in first if r[5]}
    spark.conf.set(size, "4m")
    try:
        assert plan() == first
    finally:
        spark.conf.unset(size)
