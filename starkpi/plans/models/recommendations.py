"""Product recommendations based on popularity and association rules."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from starkpi.functions.numbers import ratio, zero_if_null
from starkpi.operators.joins import join_dimensions, union_by_name
from starkpi.operators.materialize import stage
from starkpi.operators.ordering import with_row_number
from starkpi.plans import defaults
from starkpi.plans.products.baskets import count_product_pairs, build_baskets
from starkpi.session import estimate_task_count
from starkpi.star import Star

# Minimum support (number of shared baskets) and minimum confidence for an association rule.
MIN_BASKETS = 3
MIN_CONFIDENCE = Decimal("0.05")
# Skew threshold: customers with more purchase rows are spread across tasks by product instead of scored in one.
MAX_GATHERED_ROWS = 10_000

_PURCHASE_KEYS = ["id_cliente", "id_producto"]
_PURCHASES_PER_TASK = 200_000
_RULES_PER_LIST = 64


def recommend(
    star: Star, cutoff: date = defaults.LAST_QUARTER_START, n: int = 5
) -> DataFrame:
    """Return each customer's top `n` products among those they had not bought before `cutoff`.

    A product's score is its share of all purchases, plus the confidence of the rules that recommend it,
    averaged over the customer's purchases. The top `n` is exact without a customer-product cross join:
    a product that no rule recommends can only qualify as one of the `n` most popular products that the
    customer has not bought. `acierto` flags whether the customer bought it on or after `cutoff`.
    """
    sales = star.completed("fecha", *_PURCHASE_KEYS)
    history = star.replace(sales=sales.filter(col("fecha") < cutoff))
    purchases = stage(
        history.sales.groupBy(*_PURCHASE_KEYS).agg(count("*").alias("times"))
    )
    holdout = sales.filter(col("fecha") >= cutoff).select(
        *_PURCHASE_KEYS, lit(True).alias("taken")
    )
    count_aggs = [
        count("times").alias("owned"),
        F.sum("times").alias("purchases"),
        count("*").alias("rows"),
    ]
    customers = stage(
        union_by_name([purchases, holdout]).groupBy("id_cliente").agg(*count_aggs)
    )
    skewed_keys = stage(
        customers.filter(col("rows") > MAX_GATHERED_ROWS).select("id_cliente")
    )
    customers = customers.filter(col("owned") > 0).drop("rows")
    popularity = stage(_compute_popularity(purchases))
    purchases = stage(
        join_dimensions(
            purchases,
            {"id_cliente": customers, "id_producto": popularity.drop("share")},
        )
    )
    rules = stage(_chunk_rules(_mine_association_rules(history, popularity)))

    def build_scoring_input(join_type: str) -> DataFrame:
        """Union candidates, past purchases and holdout purchases, so one aggregation replaces a chain of joins."""
        customers_df, past_df, holdout_df = (
            df.join(skewed_keys, "id_cliente", join_type)
            for df in (customers, purchases, holdout)
        )
        with_rules = join_dimensions(
            past_df, {"id_producto": rules}, like=purchases
        ).withColumn("has", lit(True))
        return union_by_name(
            [
                with_rules,
                _get_popular_candidates(past_df, customers_df, popularity, n),
                holdout_df,
            ]
        )

    # Repartition by customer before exploding the rules, so the exploded rows are never shuffled.
    top_n = _select_top_recommendations(
        build_scoring_input("left_anti").repartition(
            estimate_task_count(purchases, _PURCHASES_PER_TASK), "id_cliente"
        ),
        n,
    )
    return (
        top_n
        if skewed_keys.isEmpty()
        else top_n.unionByName(
            _select_top_recommendations(build_scoring_input("left_semi"), n)
        )
    )


def _select_top_recommendations(scoring_input: DataFrame, n: int) -> DataFrame:
    """Return the top `n` products per customer. Each input row covers its own product and those in its `rules`."""
    rule = col("rule")
    exploded = scoring_input.withColumn(
        "rule", explode_outer(concat("rules", array(lit(None))))
    ).select(
        "id_cliente",
        coalesce(rule["leads_to"], "id_producto").alias("id_producto"),
        coalesce(rule["share"], "share").alias("share"),
        (rule["confidence"] * col("times") / col("purchases")).alias("pull"),
        when(rule.isNull(), col("has")).alias("has"),
        "taken",
    )
    # Round so that floating-point summation order cannot break ties between equal scores.
    score = F.round(F.max("share") + zero_if_null(F.sum("pull")), 12)
    rank_window = Window.partitionBy("id_cliente").orderBy(
        desc("puntaje"), "id_producto"
    )
    return (
        exploded.groupBy(*_PURCHASE_KEYS)
        .agg(
            score.alias("puntaje"),
            F.max("has").alias("has"),
            F.max("taken").isNotNull().alias("acierto"),
        )
        .filter(col("puntaje").isNotNull() & col("has").isNull())
        .withColumn("posicion", row_number().over(rank_window))
        .filter(col("posicion") <= n)
        .select("id_cliente", "posicion", "id_producto", "puntaje", "acierto")
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's `share` of all customer-product pairs and its popularity rank (`place`)."""
    buyer_counts = purchases.groupBy("id_producto").agg(count("*").alias("buyers"))
    ranked = with_row_number(buyer_counts, [desc("buyers"), "id_producto"], "place")
    return ranked.select(
        "id_producto",
        "place",
        ratio("buyers", purchases.agg(count("*")).scalar()).alias("share"),
    )


def _mine_association_rules(history: Star, popularity: DataFrame) -> DataFrame:
    """Return association rules `id_producto` -> `leads_to`, with their `confidence` and the consequent's `share`."""
    directions = [
        struct(
            col(f"producto_{antecedent}").alias("id_producto"),
            col(f"producto_{consequent}").alias("leads_to"),
            ratio("canastas", f"canastas_{antecedent}").alias("confidence"),
        )
        for antecedent, consequent in ["ab", "ba"]
    ]
    rules = count_product_pairs(
        build_baskets(history), MIN_BASKETS, MIN_CONFIDENCE
    ).select(inline(array(*directions)))
    shares = popularity.select(col("id_producto").alias("leads_to"), "share")
    return rules.filter(col("confidence") >= float(MIN_CONFIDENCE)).join(
        shares, "leads_to"
    )


def _chunk_rules(rules: DataFrame) -> DataFrame:
    """Collect each product's `rules` into arrays of at most `_RULES_PER_LIST` elements."""
    position = row_number().over(Window.partitionBy("id_producto").orderBy("leads_to"))
    chunks = rules.withColumn("list", ceil(position / _RULES_PER_LIST)).groupBy(
        "id_producto", "list"
    )
    return chunks.agg(
        collect_list(struct("leads_to", "confidence", "share")).alias("rules")
    ).drop("list")


def _get_popular_candidates(
    purchases: DataFrame, customers: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return a small candidate set per customer that includes the `n` most popular products they have not bought.

    Each of those products ranks in the top `n` or within `n` ranks after a product the customer has bought,
    and its rank is at most `n` plus the number of distinct products they have bought.
    """
    max_rank = col("owned") + n
    start_ranks = purchases.filter(col("place") < max_rank).select(
        "id_cliente", "owned", "place"
    )
    start_ranks = start_ranks.union(customers.select("id_cliente", "owned", lit(0)))
    next_ranks = sequence(col("place") + 1, least(col("place") + n, max_rank))
    candidate_ranks = start_ranks.select(
        "id_cliente", explode(next_ranks).alias("place")
    )
    return join_dimensions(candidate_ranks, {"place": popularity}, "inner").select(
        *_PURCHASE_KEYS, "share"
    )
