"""Product analysis: the most clicked products of each city, with product attributes.

Clicks are counted per (city, product) with partial aggregation, ranked per city with
a per-task top-n before the shuffle, and only the winners are joined to the product
dimension, whose status is read from its JSON ``extend_info``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_PRODUCT_COLUMNS = ["city_id", "rank", "product_id", "product_name", "product_status", "click_count"]


def product_status(extend_info) -> F.Column:
    """``product_status`` of the JSON text as an integer; null when absent or unreadable."""
    text = F.get_json_object(extend_info, "$.product_status")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def product_attributes(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", product_status(F.col("extend_info")).alias("product_status"))


def city_product_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (city of the request, clicked product); null cities or products skipped."""
    return (
        actions.where(F.col("click_product_id").isNotNull() & F.col("city_id").isNotNull())
        .groupBy("city_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_products_per_city(clicks: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Each city's ``n`` most clicked products (ties by product id) with name and status."""
    window = Window.partitionBy("city_id").orderBy(F.col("click_count").desc(), F.col("product_id"))
    leaders = clicks.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    return leaders.join(product_attributes(products), "product_id", "left").select(*TOP_PRODUCT_COLUMNS)
