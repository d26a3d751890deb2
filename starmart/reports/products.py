"""Product rankings and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import safe_divide, total
from starmart.functions.orders import is_delivered
from starmart.operators.components import connected_components
from starmart.operators.joins import spread_join
from starmart.operators.pairs import CoOccurrence, count_cooccurrences
from starmart.plans.sales import Sales
from starmart.sources.scratch import materialize


def top_products_per_category(sales: Sales, k: int = 5) -> DataFrame:
    """Return the top `k` products per category by delivered revenue, with their share of the category total."""
    products = materialize(
        sales("product_id", "product_category", "order_status", "price")
        .where(is_delivered())
        .groupBy("product_category", "product_id")
        .agg(total("price").alias("revenue"), F.count("*").alias("units"))
    )
    # Filter directly on the row number so that each task shuffles only its local top k rows per category.
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    top_products = products.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= k)
    category_totals = products.groupBy("product_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return spread_join(
        top_products, category_totals, "product_category", nulls_match=True
    ).select(
        "product_category",
        "position",
        "product_id",
        "revenue",
        "units",
        safe_divide(F.col("revenue"), F.col("category_revenue")).alias("revenue_share"),
    )


def _count_product_cooccurrences(sales: Sales) -> CoOccurrence:
    return count_cooccurrences(sales("order_id", "product_id").toDF("basket", "item"))


def product_pairs(sales: Sales) -> DataFrame:
    """Return product pairs that co-occur in at least two orders. `lift` is observed over expected co-occurrence."""
    cooccurrences = _count_product_cooccurrences(sales)
    return cooccurrences.pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"double(shared) * {cooccurrences.basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def product_families(sales: Sales, min_percent: int = 5) -> DataFrame:
    """Assign each sold product to a family, its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least two orders and in at least `min_percent` percent of
    each product's orders. `family_id` is the smallest product ID in the component.
    """
    cooccurrences = _count_product_cooccurrences(sales)
    qualifying_pairs = cooccurrences.pairs.where(
        f"shared * 100 >= greatest(baskets_a, baskets_b) * {min_percent}"
    )
    edges = materialize(qualifying_pairs.select("item_a", "item_b"))
    degrees = (
        edges.selectExpr("explode(array(item_a, item_b)) AS node")
        .groupBy("node")
        .count()
    )
    components = connected_components(edges, "item_a", "item_b")
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    connected_nodes = spread_join(components, component_sizes, "component").join(
        degrees, "node"
    )
    return cooccurrences.items.join(
        connected_nodes, F.expr("item = node"), "left"
    ).selectExpr(
        "item AS product_id",
        "coalesce(component, item) AS family_id",
        "coalesce(size, 1) AS family_size",
        "coalesce(count, 0) AS links",
    )
