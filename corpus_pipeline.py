"""From raw documents to token shards of a training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last
return the columns of ``docs``. ``run`` stores what a stage returns and gives it to the
next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm import decontaminate, mixing, ngram_join, quality, token_shards
from cabtrail.llm.token_counts import read_tokenizer
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is not listed; a row without an id stays."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than not, and not more likely toxic than not."""
    judged = quality.judge(docs, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))
    return _without(docs, judged.where("NOT keep"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return _without(docs, ngram_join.near_duplicates(docs).where("component_id != doc_id"))


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return _without(docs, decontaminate.find_items(docs, read_table(spark, tables_dir, "benchmark")))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, whole, at most twice.

    Rows are told apart by id, text and source, so ids may be null or repeated; rows equal
    in all three are taken equally often.
    """
    key = F.struct("doc_id", F.xxhash64("text", "source")).alias("key")
    mix = mixing.mix_sources(docs.select(key, "text", "source"), [3, 1, 2], 1.5, 2, whole_documents=True, id_col="key")
    passes = mix.groupBy("key").agg(F.round(F.avg("passes")).cast("int").alias("passes")).where("passes > 0")
    rows = docs.select(key, F.struct("*").alias("row")).join(passes, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")


def tokenized_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token shards; returns where each document lies, and the shards' folder."""
    path = work_dir(spark, "token-shards")
    token_shards.write_shards(docs, path, read_tokenizer("byte_bpe_50k.json"))
    return token_shards.read_index(spark, path).withColumn("shards", F.lit(path))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token-ID output", tokenized_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
