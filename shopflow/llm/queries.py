"""The corpus operations applied to the tables of a folder, one row per document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopflow.llm import (collocations, decontamination, language, lexical, mixing, near_dup, quality, secret_scan, token_store,
                          topk, warc)
from shopflow.llm.scratch import Scratch
from shopflow.session import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3, repeating, takes from each document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), Scratch(spark, "source-mix"))
    return mixing.words_taken(mix).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Model from the quality labels of three of four folds of the documents."""
    labels = _table(spark, folder, "labels").where(fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    return quality.train(_table(spark, folder, "documents"), labels)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of the labels is held out."""
    ship_package(spark)
    model = quality_model(spark, folder)
    return (_table(spark, folder, "documents")
            .select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), quality.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in 1/64 steps."""
    ship_package(spark)
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.quantize("embedding").alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), Scratch(spark, "nearest-vectors"), k=20)


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids in a token store written from all documents."""
    ship_package(spark)
    path = f"{Scratch(spark, 'tokenized').path}/store"
    token_store.write_tokens(_table(spark, folder, "documents"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one of three folds of the labels is held out."""
    ship_package(spark)
    docs = _table(spark, folder, "documents")
    found = language.identify("text", language.train(docs.where(fold("doc_id", 3) != 1)))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, and whether they make up a twentieth of it."""
    ship_package(spark)
    docs = decontamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                         _table(spark, folder, "benchmark"), Scratch(spark, "benchmark-passages"))
    hits = F.col("hits")
    return docs.select("doc_id", hits["words"].alias("n_words"), decontamination.words_hit(hits).alias("n_hit"),
                       F.size(hits["items"]).cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort(hits["items"]), ","), 256).alias("items_sha256"),
                       decontamination.contaminated(hits).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds and the places of all."""
    ship_package(spark)
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("found", lambda s: s["kind"].isin([rule.kind for rule in secret_scan.BASE_RULES]))
    return found.select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES],
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    ship_package(spark)
    return near_dup.near_duplicates(_table(spark, folder, "documents"), Scratch(spark, "duplicate-groups")).select("doc_id", "class_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every page's payload, read back from archives that hold equal payloads once."""
    ship_package(spark)
    scratch = Scratch(spark, "archived-pages")
    path = f"{scratch.path}/archive"
    warc.write_archive(_table(spark, folder, "pages"), path, scratch)
    records = scratch.table(warc.read_archive(spark, path).select(
        "record_id", "type", F.col("page_id").cast("long").alias("page_id"), "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")), "records")
    return warc.resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("original").alias("refers_to"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    ship_package(spark)
    found = lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), Scratch(spark, "benchmark-neighbours"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    ship_package(spark)
    return collocations.collocations(_table(spark, folder, "documents"), Scratch(spark, "common-phrases"))
