"""Market-basket counts over (basket, item) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """Every pair of different items found in one basket, with exact counts.

    ``baskets`` has one row per basket and item; repeated rows count once.
    Returns ``item_a`` < ``item_b``, the baskets ``together`` and those with
    either item (``baskets_a``, ``baskets_b``), and ``lift``, how much more
    often they meet than independent items would.

    Pairs are counted in the task that makes them before they are shuffled by
    pair, so a popular item is spread over its partners.
    """
    rows = baskets.select(F.col(basket).alias("_basket"), F.col(item).alias("_item")).distinct()
    counts = rows.groupBy("_item").agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count_distinct("_basket").alias("_baskets"))
    items = rows.groupBy("_basket").agg(F.sort_array(F.collect_list("_item")).alias("_items")).filter(F.size("_items") > 1)
    firsts = items.select("_items", F.posexplode("_items").alias("_at", "item_a"))
    later = F.slice("_items", F.col("_at") + 2, F.size("_items"))
    pairs = (firsts.select("item_a", F.explode(later).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    lift = F.col("together") * F.col("_baskets") / (F.col("baskets_a") * F.col("baskets_b"))
    return (pairs.join(counts.select(F.col("_item").alias("item_a"), F.col("_n").alias("baskets_a")), "item_a")
            .join(counts.select(F.col("_item").alias("item_b"), F.col("_n").alias("baskets_b")), "item_b")
            .crossJoin(F.broadcast(total))  # one row
            .select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")))
