"""User x shop interaction tables: counts, per-user maps, visited flags and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import stored


def interaction_counts(pay: DataFrame) -> DataFrame:
    """(user_id, shop_id, n): payment rows per user and shop, repeats counted."""
    return pay.groupBy("user_id", "shop_id").agg(F.count("*").alias("n"))


def interaction_map(pay: DataFrame) -> DataFrame:
    """(user_id, shops): map from shop to payment count. Counts from every partition add up."""
    counts = interaction_counts(pay)
    return counts.groupBy("user_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("shop_id", "n")))).alias("shops"))


def visited(pay: DataFrame) -> DataFrame:
    """(user_id, shop_id) for every shop each user has paid at."""
    return pay.select("user_id", "shop_id").distinct()


def pair_counts(pay: DataFrame, pairs: DataFrame) -> DataFrame:
    """Payment count for each requested (user_id, shop_id), 0 when there is none."""
    return (pairs.join(interaction_counts(pay), ["user_id", "shop_id"], "left")
            .select("user_id", "shop_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def top_pairs(pay: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs with the most payments, ranked by n desc, then user_id and shop_id."""
    order = [F.col("n").desc(), F.col("user_id").asc(), F.col("shop_id").asc()]
    top = interaction_counts(pay).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "user_id", "shop_id", "n")


def payments_of(pay: DataFrame, users: DataFrame) -> DataFrame:
    """Every payment row of the given users, repeats and all columns kept."""
    return pay.join(users.select("user_id").distinct(), "user_id", "left_semi").select(*pay.columns)


def retention(events: DataFrame) -> DataFrame:
    """(shop_id, first_month, month, buyers): how many of a shop's new buyers of a month pay in each month.

    `events` has user_id, shop_id and event_time. A user and shop hold one entry for each month at most.
    """
    month = F.trunc("event_time", "month").alias("month")
    active = events.select("user_id", "shop_id", month).groupBy("user_id", "shop_id").agg(
        F.collect_set("month").alias("months"))
    return (active.select("shop_id", F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
            .groupBy("shop_id", "first_month", "month").agg(F.count("*").alias("buyers")))


def by_category(events: DataFrame, shops: DataFrame, names: list[str]) -> DataFrame:
    """(month, level, *names, payments, buyers, shops) down the path of categories that `names` lists.

    `events` has user_id, shop_id and event_time, one row per payment; `shops` one row per shop. Level 0
    takes all payments together, each further level groups them by one more name; names below a row's
    level are null. Every user counts once per group, so a group of any size spreads over its users.
    Until the end a group goes by its lowest shop, as names can be long and every user repeats them.
    """
    listed = shops.where(F.col("shop_id").isNotNull())
    first = [F.min("shop_id").over(Window.partitionBy(*names[:level])) for level in range(1, len(names) + 1)]
    everything = F.lit(None).cast("long")
    placed_shops = stored(listed.select("shop_id", *names, F.array(everything, *first).alias("groups")), "shop-groups")
    month = F.trunc("event_time", "month").alias("month")
    groups = ["month", "level", "first_shop"]
    levels = F.posexplode("groups").alias("level", "first_shop")
    paid = events.groupBy(month, "shop_id", "user_id").agg(F.count("*").alias("n"))
    placed = paid.join(placed_shops.select("shop_id", "groups"), "shop_id")
    users = (placed.groupBy("month", "groups", "user_id").agg(F.sum("n").alias("n"))
             .select("month", "user_id", "n", levels).groupBy(*groups, "user_id").agg(F.sum("n").alias("payments")))
    active = placed.select("month", "shop_id", "groups").distinct().select("month", levels)
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    counted = users.select(*groups, "payments", one.alias("buyers"), none.alias("shops")).unionByName(
        active.select(*groups, none.alias("payments"), none.alias("buyers"), one.alias("shops")))
    totals = counted.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in ("payments", "buyers", "shops")])
    named = totals.join(placed_shops.select(F.col("shop_id").alias("first_shop"), *names), "first_shop", "left")
    return named.select("month", "level", *[F.when(F.col("level") > i, F.col(name)).alias(name)
                                            for i, name in enumerate(names)], "payments", "buyers", "shops")


def similar_shops(pay: DataFrame, k: int = 10) -> DataFrame:
    """(shop_id, rank, similar_shop_id, common_buyers, similarity): each shop's k nearest by shared buyers.

    Similarity is the shared buyers' part of all buyers of either shop; ties go to the lower shop. Pairs
    arise only between the shops of one user, once each, and are summed before they are exchanged.
    """
    seen = stored(visited(pay), "visited-shops")
    buyers = seen.groupBy("shop_id").agg(F.count("*").alias("buyers"))
    shops = seen.groupBy("user_id").agg(F.sort_array(F.collect_list("shop_id")).alias("shops"))
    each = shops.select("shops", F.posexplode("shops").alias("place", "a"))
    later = F.slice("shops", F.col("place") + 2, F.size("shops"))
    common = each.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count("*").alias("common_buyers"))
    sized = (common.join(buyers.select(F.col("shop_id").alias("a"), F.col("buyers").alias("of_a")), "a")
             .join(buyers.select(F.col("shop_id").alias("b"), F.col("buyers").alias("of_b")), "b"))
    either = F.col("of_a") + F.col("of_b") - F.col("common_buyers")
    sides = F.array(F.struct(F.col("a").alias("shop_id"), F.col("b").alias("similar_shop_id")),
                    F.struct(F.col("b").alias("shop_id"), F.col("a").alias("similar_shop_id")))
    both = sized.select(F.inline(sides), "common_buyers", (F.col("common_buyers") / either).alias("similarity"))
    order = Window.partitionBy("shop_id").orderBy(F.col("similarity").desc(), "similar_shop_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "shop_id", "rank", "similar_shop_id", "common_buyers", "similarity")
