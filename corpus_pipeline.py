"""Cleans a document table for training: each stage reads what the one before it wrote.

Every stage takes ``(spark, docs, sf_dir)``, where the folder holds the tables labels and
benchmark, and returns the documents it keeps with the columns it got; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import bpe, decontaminate, near_dedup, quality
from clickpath.llm import toxicity as toxic
from clickpath.llm.membership import without
from clickpath.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity operator marks as toxic go."""
    model = toxic.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxic.toxicity(docs, model).filter("predicted = 0").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity lies outside the bounds of their language go."""
    judged = quality.judged(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, judged.filter("not kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more, one row of the smallest doc_id stays.

    Rows are told apart by a key of their own, as a doc_id may be null or repeated. Of rows without
    words, one stays for each doc_id, and all that have none.
    """
    folder = fresh_folder(spark, "corpus")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    found = near_dedup.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=5)
    found = found.withColumnRenamed("doc_id", "row_key").join(rows.select("row_key", "doc_id"), "row_key")
    worded = F.col("n_shingles") > 0
    group = [worded.alias("worded"), F.when(~worded, F.col("doc_id")).alias("id"), F.when(worded | F.col("doc_id").isNull(), F.col("component_id")).alias("component")]
    first = found.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")).select("first.row_key")
    return without(rows, found.select("row_key").join(first, "row_key", "left_anti"), "row_key").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    found = decontaminate.with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("leaks") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as ``doc_id``, ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, bpe.read_vocabulary(), carry=["doc_id"]).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the cluster's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
