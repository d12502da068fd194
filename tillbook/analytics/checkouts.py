"""Market basket analysis. A checkout is the set of distinct products a client bought at one timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import amount_sum, money_sum
from tillbook.operators.baskets import Baskets
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.skew import Lookup
from tillbook.operators.walk import compute_pagerank


def checkout_baskets(purchases: DataFrame) -> Baskets:
    """Build one product basket per checkout. `id` lets joins distinguish duplicate rows; see `Lookup.join`."""
    line_items = purchases.select("id", "client_id", "purchase_datetime", "product_id")
    return Baskets(line_items, ["client_id", "purchase_datetime"], "product_id")


def pair_affinity(purchases: DataFrame, min_support_count: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least `min_support_count` checkouts."""
    baskets = checkout_baskets(purchases)
    pairs = find_frequent_itemsets(baskets, min_support_count, most_items=2)
    pairs = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS together"
    )
    item_counts = Lookup(
        baskets.items()
        .filter(F.col("baskets") >= min_support_count)
        .select("item", "baskets"),
        ["item"],
    )
    for suffix in "ab":
        pairs = item_counts.renamed(
            item=f"product_{suffix}", baskets=f"checkouts_{suffix}"
        ).join(pairs)
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "together",
        "checkouts_a",
        "checkouts_b",
        "together / checkouts_a AS confidence_ab",
        "together / checkouts_b AS confidence_ba",
        f"together * {baskets.count}D / (DOUBLE(checkouts_a) * checkouts_b) AS lift",
    )


def frequent_itemsets(purchases: DataFrame, min_support_count: int = 10) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_support_count` checkouts."""
    baskets = checkout_baskets(purchases)
    return find_frequent_itemsets(baskets, min_support_count).selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS product_ids",
        "size(items) AS set_size",
        "baskets AS checkouts",
        f"baskets / {baskets.count} AS support",
    )


def cluster_products(
    purchases: DataFrame, min_support_count: int = 3, min_confidence_pct: int = 5
) -> DataFrame:
    """Cluster all products into families, a proxy for the categories missing from the source.

    Two products share an edge if they co-occur in at least `min_support_count` checkouts and in at least
    `min_confidence_pct` percent of each product's checkouts. A family is a connected component,
    identified by its lowest product ID.
    """
    confidence_filter = (
        f"together * 100 >= greatest(checkouts_a, checkouts_b) * {min_confidence_pct}"
    )
    edges = (
        pair_affinity(purchases, min_support_count)
        .filter(confidence_filter)
        .selectExpr("product_a AS a", "product_b AS b")
    )
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    products = purchases.groupBy("product_id").agg(
        amount_sum("total_price").alias("revenue")
    )
    products = products.join(components, "product_id", "left")
    products = Lookup(
        products.withColumn("component", F.coalesce("component", "product_id")),
        ["product_id"],
    )
    family_totals = products.frame.groupBy("component").agg(
        F.min("product_id").alias("family_id"),
        F.count("*").alias("family_size"),
        money_sum("revenue").alias("family_revenue"),
    )
    return (
        Lookup(family_totals, ["component"], products.row_count)
        .join(products.frame)
        .drop("component", "revenue")
    )


def product_pagerank(purchases: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each product's degree (distinct co-purchased products) and PageRank in the co-purchase graph."""
    return compute_pagerank(checkout_baskets(purchases), damping).withColumnRenamed(
        "item", "product_id"
    )
