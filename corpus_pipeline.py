"""From raw documents to token shards: the stages of the training-corpus pipeline.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before kept, and the folder with
the tables ``labels`` and ``benchmark``.  All but the last return documents with the columns they were
given.  ``run`` applies the stages to the folder's ``documents`` and writes each result to the
cluster's shared folder before the next stage reads it.

No stage depends on unique or filled ids; null and empty texts pass unless a stage says otherwise, and
further columns are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.llm import decontamination, mixing, near_dup, quality, token_store
from shopflow.llm.queries import quality_model
from shopflow.llm.scratch import Scratch
from shopflow.session import ship_package


def _free(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.7) -> DataFrame:
    """Documents whose text is good with a probability of ``least`` or more."""
    ship_package(spark)
    return docs.where(quality.score("text", quality_model(spark, folder)) >= least)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words are all kept."""
    ship_package(spark)
    scratch, row = Scratch(spark, "drop-near-duplicates"), _free(docs, "row")
    rows = scratch.numbered(docs, row)
    groups = near_dup.near_duplicates(rows, scratch, row_col=row)
    return rows.join(groups.where("not first").select(F.col("row").alias(row)), row, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth of the words are benchmark passages."""
    ship_package(spark)
    hits = _free(docs, "hits")
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"),
                                          Scratch(spark, "drop-contaminated"), into=hits)
    return found.where(~decontamination.contaminated(F.col(hits))).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that bring the sources to their target weights, repeated or cut in blocks."""
    scratch, row = Scratch(spark, "mix-to-weights"), _free(docs, "row")
    rows = scratch.numbered(docs, row)
    mix = mixing.mix_sources(rows, scratch, row_col=row)
    return mixing.mixed_documents(rows, mix, row_col=row).select(*docs.columns)


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write a token store and return its index: ``doc_id, start, n_tokens, store``."""
    ship_package(spark)
    path = f"{Scratch(spark, 'token-shards').path}/store"
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.lit(path).alias("store"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("token output", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.table(stage(spark, docs, folder), f"stage-{number}")
    return docs
