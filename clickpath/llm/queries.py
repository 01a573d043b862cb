"""The operators over whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import bpe, decontaminate, divergence, html_text, language_id, near_dedup, quality, resample, top_k, toxicity, url_filter, vector_dedup


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


#: Host and path of urls that are judged by rule, whatever their host's reputation.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, matching rule and verdict. Pages labelled as of low quality count against their hosts."""
    outcomes = _read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return url_filter.judge_urls(_read(spark, folder, "pages"), outcomes, URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    found = html_text.with_main_text(_read(spark, folder, "pages"), carry=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language. One document in three is held out: its lang is never learnt from."""
    documents = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(documents.filter(~held_out))
    return language_id.languages(documents, model, carry=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    vectors = _read(spark, folder, "embeddings")
    return top_k.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary()
    coded = bpe.decode(bpe.encode(_read(spark, folder, "documents"), vocabulary, carry=["doc_id"]), vocabulary)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the edit distance in words."""
    found = decontaminate.with_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of similar documents, on shingles of four words."""
    return near_dedup.near_duplicates(_read(spark, folder, "documents"), shingle_words=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity, the bounds of its language, and whether it lies within."""
    return quality.judged(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score. One document in four is held out: its label is never learnt from."""
    documents = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents, _read(spark, folder, "labels").filter(~held_out))
    return toxicity.toxicity(documents, model, carry=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the ten terms that most set each of them off."""
    return divergence.source_divergence(_read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links with those of its label at a cosine of 0.93 or more, and its component."""
    return vector_dedup.near_duplicate_vectors(_read(spark, folder, "embeddings"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of the quarter that is drawn."""
    return resample.importance_sample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
