"""The corpus operators applied to whole tables: columns, a row for every input row, and what is held out."""

import zlib

import pytest
from pyspark.sql import functions as F

from clickpath.llm import queries
from tests.conftest import data_dir

COLUMNS = {
    "url_verdicts": ("pages", ["page_id", "host", "path", "rule", "verdict"]),
    "page_texts": ("pages", ["page_id", "url", "text", "n_chars"]),
    "token_digests": ("documents", ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    "near_duplicate_groups": ("documents", ["doc_id", "n_shingles", "component_id", "kept"]),
    "document_quality": ("documents", ["doc_id", "lang", "perplexity"]),
    "near_duplicate_vectors": ("embeddings", ["vec_id", "n_links", "component_id", "kept"]),
    "benchmark_like_sample": ("documents", ["doc_id", "n_features", "weight", "score", "rank"]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_row_gets_its_result(spark, name):
    table, columns = COLUMNS[name]
    found = getattr(queries, name)(spark, data_dir("sf0.001"))
    assert found.columns[: len(columns)] == columns
    key = columns[0]
    given = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    assert sorted(row[0] for row in found.select(key).collect()) == sorted(row[0] for row in given.select(key).collect())


def test_searches_and_audits(spark):
    root = data_dir("sf0.001")
    ranks = queries.nearest_vectors(spark, root).groupBy("query_id").agg(F.count("*").alias("n"), F.max("rank").alias("last")).collect()
    assert ranks and all(row.query_id % 20 == 0 and row.n == row.last == 20 for row in ranks)
    assert queries.benchmark_leaks(spark, root).columns[0] == "doc_id"
    assert {row.part for row in queries.source_audit(spark, root).select("part").distinct().collect()} == {"pair", "term"}


@pytest.mark.parametrize(("name", "table", "column", "parts", "held"), [("document_languages", "documents", "lang", 3, 1), ("document_toxicity", "labels", "toxic", 4, 2)])
def test_held_out_answers_are_not_learnt(spark, tmp_path, name, table, column, parts, held):
    """With every held-out answer changed, all predictions stay."""
    root = data_dir("sf0.001")
    for copied in ("documents", "labels"):
        rows = spark.read.parquet(f"{root}/{copied}.parquet")
        if copied == table:
            other = F.lit("xx") if column == "lang" else 1 - F.col(column)
            rows = rows.withColumn(column, F.when(F.crc32(F.col("doc_id").cast("string")) % parts == held, other).otherwise(F.col(column)).cast(rows.schema[column].dataType))
        rows.write.parquet(f"{tmp_path}/{copied}.parquet")
    before, after = (sorted(map(tuple, getattr(queries, name)(spark, folder).collect())) for folder in (root, str(tmp_path)))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % parts == held) for row in before)
    assert [row[2] for row in before] == [row[2] for row in after]
