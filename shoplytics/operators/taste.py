"""Personal offers: users' and shops' factors learnt from payment counts, and each user's best new shops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.sampling import with_position
from shoplytics.session import stored

#: Shops whose factors are sent to the tasks at once, and users scored at once.
SHOP_BLOCK = 1 << 15
USER_BLOCK = 1024
#: Shops scored at once: few at first, as those with the largest factors mostly hold the best.
FIRST_SHOPS, MOST_SHOPS = 128, 4096


def learn_taste(counts: DataFrame, rank: int = 4, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Factors (id, features) of users and of shops from `counts` (user, slot, n), both keys integers.

    Payments are taken as signs of liking, the more the surer, not as ratings. Most users pay at few
    shops, so few factors, strongly regularised, predict later payments better than many.
    """
    als = ALS(userCol="user", itemCol="slot", ratingCol="n", rank=rank, implicitPrefs=True, alpha=1.0,
              regParam=1.0, maxIter=10, seed=seed)
    model = als.fit(counts)
    return model.userFactors, model.itemFactors


def _k_best(scores: np.ndarray, slots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every row and their slots, best first, ties to the lower slot."""
    rows, cols = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    order = np.lexsort((slots[rows, cols], -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    rows, cols = rows[kept], cols[kept]
    return scores[rows, cols].reshape(-1, k), slots[rows, cols].reshape(-1, k)


def best_new_slots(users: np.ndarray, seen: tuple[np.ndarray, np.ndarray], factors: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Scores and slots of each user's k best slots without those `seen` (rows, slots), and the number of scores made.

    A score is at most the product of both lengths. Slots are taken from the longest factors on, and a user
    is done when no slot left can reach the k-th best score. Missing slots score -inf.
    """
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    rows, places = seen[0], place[seen[1]]
    # Rounding must not rule out a slot.
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-9)
    best, slots = np.full((len(users), k), -np.inf), np.full((len(users), k), len(factors))
    left, at, width, made = np.arange(len(users)), 0, FIRST_SHOPS, 0
    while len(left) and at < len(order):
        some = order[at:at + width]
        scores = users[left] @ factors[some].T
        made += scores.size
        line = np.full(len(users), -1)
        line[left] = np.arange(len(left))
        known = (places >= at) & (places < at + width) & (line[rows] >= 0)
        scores[line[rows[known]], places[known] - at] = -np.inf
        best[left], slots[left] = _k_best(np.hstack([best[left], scores]), np.hstack(
            [slots[left], np.broadcast_to(some, scores.shape)]), k)
        at, width = at + width, min(2 * width, MOST_SHOPS)
        if at < len(order):
            left = left[reach[left] * lengths[order[at]] >= best[left, -1]]
    return best, slots, made


def _best_new(users: DataFrame, factors: np.ndarray, first: int, k: int) -> DataFrame:
    """(user_id, slot, score) of each user's k best among the slots from `first` on that are not in `seen`."""

    def scored(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), USER_BLOCK):
                some = part[at:at + USER_BLOCK]
                rows = np.repeat(np.arange(len(some)), some["seen"].map(len))
                seen = np.concatenate(some["seen"].to_numpy()) - first
                here = (seen >= 0) & (seen < len(factors))
                scores, slots, _ = best_new_slots(np.stack(some["features"].to_numpy()).astype(np.float64),
                                                  (rows[here], seen[here]), factors, k)
                found = scores > -np.inf
                yield pd.DataFrame({"user_id": np.repeat(some["user_id"].to_numpy(), found.sum(axis=1)),
                                    "slot": first + slots[found], "score": scores[found]})

    return users.mapInPandas(scored, "user_id long, slot int, score double")


def personal_offers(counts: DataFrame, shops: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """(user_id, rank, shop_id, score): each user's k best shops among those without a payment of theirs.

    `counts` has user_id, shop_id and n; `shops` has shop_id and its slot, numbered from 0 by shop_id.
    Shops that nobody paid at score 0, and ties go to the lower shop_id. Users with fewer new shops
    get fewer offers. Shop factors go to the tasks one block of bounded size after another.
    """
    spark = counts.sparkSession
    users = with_position(counts.select("user_id").distinct(), [F.col("user_id")], name="user")
    paid = stored(counts.join(shops, "shop_id").join(users.withColumn("user", F.col("user").cast("int")), "user_id")
                  .select("user_id", "user", "slot", "n"), "taste-counts")
    if paid.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, shop_id long, score double")
    of_users, of_shops = learn_taste(paid, seed=seed)
    of_shops = stored(of_shops, "shop-factors")
    seen = paid.groupBy("user_id", "user").agg(F.collect_set("slot").alias("seen"))
    known = stored(seen.join(of_users.withColumnRenamed("id", "user"), "user").select("user_id", "features", "seen"),
                   "user-factors")
    width = of_shops.select(F.size("features")).first()[0]
    found = None
    n = shops.count()
    for first in range(0, n, SHOP_BLOCK):
        factors = np.zeros((min(SHOP_BLOCK, n - first), width))
        # At most SHOP_BLOCK rows.
        block = of_shops.where((F.col("id") >= first) & (F.col("id") < first + SHOP_BLOCK)).toPandas()
        if len(block):
            factors[block["id"].to_numpy() - first] = np.stack(block["features"].to_numpy())
        best = _best_new(known, factors, first, k)
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "slot"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(shops, "slot").select(
        "user_id", "rank", "shop_id", "score")
