"""The shop dimension: de-duplication, numeric encoding, vector slots and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.hashing import java_string_hash, location_key
from shoplytics.operators.sampling import with_position

SHOP_COLUMNS = ["shop_id", "city_name", "location_id", "per_pay", "score", "comment_cnt",
                "shop_level", "cate_1_name", "cate_2_name", "cate_3_name"]
CATEGORY_COLUMNS = ["cate_1_name", "cate_2_name", "cate_3_name"]
ATTRIBUTE_COLUMNS = ["shop_id", "city_number", "location_number", "per_pay", "score",
                     "comment_cnt", "shop_level"]


def distinct_shops(shops: DataFrame) -> DataFrame:
    """One row per shop_id; rows sharing a shop_id are copies of one shop."""
    return shops.dropDuplicates(["shop_id"])


def fill_missing(df: DataFrame, numeric: list[str], text: list[str] | None = None) -> DataFrame:
    """Null numbers become 0 and null text becomes '0'."""
    out = df.na.fill(0, subset=numeric)
    if text:
        out = out.na.fill("0", subset=text)
    return out


def encode_shops(shops: DataFrame) -> DataFrame:
    """Shops with city_number (JVM string hash of the city) and location_number, gaps zero-filled."""
    d = distinct_shops(shops)
    city = java_string_hash("city_name")
    encoded = d.select(
        "shop_id",
        city.alias("city_number"),
        location_key(city, F.col("location_id")).alias("location_number"),
        "per_pay", "score", "comment_cnt", "shop_level", *CATEGORY_COLUMNS)
    return fill_missing(encoded, ["per_pay", "score", "comment_cnt", "shop_level"], CATEGORY_COLUMNS)


def shop_attributes(encoded: DataFrame) -> DataFrame:
    """The shop key and its six numeric model attributes; category names dropped."""
    return encoded.select(*ATTRIBUTE_COLUMNS)


def located_attributes(shops: DataFrame) -> DataFrame:
    """The shop key, its location_id as it is, and the other numeric attributes, gaps zero-filled."""
    numeric = ["location_id", "per_pay", "score", "comment_cnt", "shop_level"]
    return fill_missing(distinct_shops(shops).select("shop_id", *numeric), numeric)


def vocabulary(shops: DataFrame) -> DataFrame:
    """(shop_id, slot): 0-based slot of each known shop in ascending shop_id order."""
    ids = shops.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    return (with_position(ids, [F.col("shop_id").asc()], name="_pos")
            .select("shop_id", (F.col("_pos") - 1).cast("int").alias("slot")))


def city_codes(shops: DataFrame) -> DataFrame:
    """Per exact city spelling: its city_number and the number of distinct shops."""
    return (shops.groupBy("city_name")
            .agg(F.countDistinct("shop_id").alias("shops"))
            .select("city_name", java_string_hash("city_name").alias("city_number"), "shops"))


def merge_by_key(current: DataFrame | None, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Upsert: incoming rows replace current rows with the same key, new keys are inserted.

    Incoming rows sharing a key must be copies; one of them is kept.
    """
    latest = incoming.dropDuplicates(key)
    if current is None:
        return latest
    kept = current.join(latest.select(*key), key, "left_anti")
    return kept.unionByName(latest)
