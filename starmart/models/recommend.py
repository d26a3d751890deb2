"""Product recommendations from association rules mined across all orders.

A rule's gain is how much a product's probability on an order line adjacent to another product exceeds its overall
purchase rate. A product's score for a customer combines the summed gains of rules from the customer's purchased
products with a popularity prior, so popularity dominates for customers with little history.

Every order line is used, but paired only with its two adjacent lines. The gains of a product's rules therefore sum
to at most 2, which bounds the number of rules, and the total cost is linear in the number of purchases.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import spread_join, union_all
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.ordered import find_large_groups
from starmart.operators.pairs import CoOccurrence, count_adjacent_cooccurrences
from starmart.plans.sales import Sales
from starmart.sources.scratch import materialize

# Rule confidence is smoothed as if the antecedent had this many extra orders without the consequent.
PRIOR_ORDERS = 10
# The popularity prior has the same weight as this many of a customer's purchased products.
PRIOR_PURCHASES = 10
# Minimum increase in purchase probability for a product pair to form a rule.
MIN_GAIN = 0.01

_RANKS_PER_ROW = 1000


def association_rules(cooccurrence: CoOccurrence) -> DataFrame:
    """Build rules from `product_id` to `suggests`, with the consequent's `orders` count and probability `gain`."""
    directed_pairs = cooccurrence.pairs.selectExpr(
        "shared",
        "stack(2, item_a, baskets_a, item_b, baskets_b, item_b, baskets_b, item_a, baskets_a)"
        " AS (product_id, own_orders, suggests, orders)",
    )
    gain = f"shared / (own_orders + {PRIOR_ORDERS}) - try_divide(orders, {cooccurrence.basket_count})"
    # Cast gains to decimal so that scores don't depend on summation order.
    rules = directed_pairs.where(f"{gain} >= {MIN_GAIN}")
    return rules.selectExpr(
        "product_id", "suggests", "orders", f"CAST({gain} AS decimal(8,7)) AS gain"
    )


def recommend_products(sales: Sales, cutoff_date: date, k: int = 10) -> DataFrame:
    """Return each customer's top `k` unpurchased products, based on purchases before `cutoff_date`.

    Products with no matching rule are scored by popularity alone. The exact top `k` are therefore among the rule
    candidates and the `k` most popular unpurchased products, so only those are scored.
    """
    facts = sales(
        "customer_id", "order_id", "order_item_id", "product_id", "purchase_date"
    )
    facts = materialize(
        facts.where(F.col("purchase_date") < cutoff_date).drop("purchase_date")
    )
    basket_items = facts.selectExpr(
        "order_id AS basket", "product_id AS item", "order_item_id AS place"
    )
    cooccurrence = count_adjacent_cooccurrences(basket_items)
    purchases = materialize(facts.select("customer_id", "product_id").distinct())
    customers = purchases.groupBy("customer_id").agg(F.count("*").alias("purchases"))

    rule_candidates = spread_join(
        purchases, materialize(association_rules(cooccurrence)), "product_id"
    )
    candidates = union_all(
        [
            rule_candidates.selectExpr(
                "customer_id", "suggests AS product_id", "orders", "gain"
            ),
            _popular_candidates(customers, cooccurrence.items, k),
            purchases.withColumn("owned", F.lit(True)),
        ]
    )
    if find_large_groups(purchases, ["customer_id"]).isEmpty():
        # Every customer fits in one task, so the aggregation and the top-k window can share a single shuffle.
        candidates = candidates.repartition("customer_id")
    popularity = f"try_divide(max(orders), {cooccurrence.basket_count})"
    scored_df = candidates.groupBy("customer_id", "product_id").agg(
        F.expr(f"coalesce(sum(gain), 0) + {PRIOR_PURCHASES} * {popularity} AS weight"),
        F.max("owned").alias("owned"),
    )
    # Filter directly on the row number so that each task shuffles only its local top k per customer.
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("weight"), "product_id")
    )
    top_k_df = (
        scored_df.where("owned IS NULL")
        .withColumn("position", position)
        .where(F.col("position") <= k)
    )
    return top_k_df.join(customers, "customer_id").selectExpr(
        "customer_id",
        "position",
        "product_id",
        f"weight / (purchases + {PRIOR_PURCHASES}) AS score",
    )


def _popular_candidates(customers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return the `purchases + k` most popular products for each customer, so that at least `k` are unpurchased."""
    ranked = assign_surrogate_keys(
        products.toDF("product_id", "orders"), "rank", [F.desc("orders"), "product_id"]
    )
    limit = f"purchases + {k}"
    # Every customer needs the top ranks, so attach them as one array via a scalar subquery. Join only the rest.
    top_products = ranked.where(F.col("rank") <= _RANKS_PER_ROW)
    top_array = top_products.selectExpr(
        "sort_array(collect_list(struct(rank, product_id, orders)))"
    ).scalar()
    top_df = customers.withColumn(
        "leaders",
        F.slice(top_array, 1, F.expr(f"int(least({limit}, {_RANKS_PER_ROW}))")),
    )
    block_starts = (
        f"explode(sequence({_RANKS_PER_ROW + 1}L, {limit}, {_RANKS_PER_ROW})) AS first"
    )
    blocks = customers.where(f"{limit} > {_RANKS_PER_ROW}").selectExpr(
        "*", block_starts
    )
    ranks = blocks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {limit}))) AS rank",
    )
    candidates = union_all(
        [
            top_df.select("customer_id", F.inline("leaders")),
            spread_join(ranks, ranked, "rank"),
        ]
    )
    return candidates.select("customer_id", "product_id", "orders")
