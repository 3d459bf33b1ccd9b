"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

Small baskets enumerate all their pairs. That is too expensive for large baskets, which generate
only candidate pairs that could occur in another basket; see :func:`_generate_large_basket_pairs`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.joins import skew_join
from shopsignal.session import materialize

SMALL_BASKET_THRESHOLD = 64


def count_cooccurrences(
    basket_items: DataFrame, small_basket_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Count item pair co-occurrences in distinct ``(basket, item)`` rows.

    Returns ``(item_a, item_b, both, baskets_a, baskets_b)`` with ``item_a < item_b``.
    ``small_basket_threshold`` selects the algorithm and does not affect the result.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = skew_join(
        basket_items, item_counts.filter(F.col("baskets") >= 2), ["item"]
    )
    basket_sizes = frequent_items.groupBy("basket").agg(
        F.count("*").alias("size"), F.sum("baskets").alias("company")
    )
    entries = materialize(
        skew_join(frequent_items, basket_sizes.filter(F.col("size") >= 2), ["basket"])
    )

    pairs = _generate_small_basket_pairs(
        entries.filter(F.col("size") <= small_basket_threshold)
    )
    large_baskets = entries.filter(F.col("size") > small_basket_threshold)
    if not large_baskets.isEmpty():
        pairs = pairs.unionByName(
            _generate_large_basket_pairs(large_baskets, entries, small_basket_threshold)
        )
    return (
        pairs.groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
        )
        .agg(F.count("*").alias("both"))
        .filter(F.col("both") >= 2)
        .select("item_a", "item_b", "both", "baskets_a", "baskets_b")
    )


def _generate_small_basket_pairs(entries: DataFrame) -> DataFrame:
    subsequent_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        entries.groupBy("basket")
        .agg(F.sort_array(F.collect_list(F.struct("item", "baskets"))).alias("items"))
        .select("items", F.posexplode("items").alias("place", "a"))
        .select("a", F.explode(subsequent_items).alias("b"))
    )


def _generate_large_basket_pairs(
    large_baskets: DataFrame, entries: DataFrame, tile_size: int
) -> DataFrame:
    """Generate every pair a large basket shares with another, plus few extras, once per basket.

    The search always starts from the lower-degree side (Chiba and Nishizeki, 1985). An item whose
    basket count is at least this basket's size is *high-degree* and is paired with the whole
    basket. The remaining items are joined to the few other baskets that contain them and paired
    only within each overlap. If its overlaps would produce more pairs than the basket itself, the
    basket's pairs are enumerated directly instead.
    """
    is_high_degree = F.col("baskets") >= F.col("size")
    partner_items = entries.select(F.col("basket").alias("partner"), "item")
    matches = (
        large_baskets.filter(~is_high_degree)
        .join(partner_items, "item")
        .filter(F.col("basket") != F.col("partner"))
    )
    overlaps = materialize(
        matches.groupBy("basket", "partner")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") >= 2)
    )
    overlap_costs = overlaps.groupBy("basket").agg(
        F.sum(F.pow("members", 2)).alias("detour")
    )
    use_all_pairs = F.coalesce(F.col("detour") > F.pow("size", 2), F.lit(False))

    full_baskets = skew_join(
        large_baskets, overlap_costs, ["basket"], "left"
    ).withColumns(
        {
            "partner": F.col("basket"),
            "members": F.col("size"),
            "leads": is_high_degree | use_all_pairs,
        }
    )
    overlaps_with_cost = skew_join(overlaps, overlap_costs, ["basket"])
    shared_items = skew_join(matches, overlaps_with_cost, ["basket", "partner"]).filter(
        ~use_all_pairs
    )
    item_sets = materialize(
        full_baskets.unionByName(shared_items.withColumn("leads", F.lit(True)))
    )
    return _generate_tiled_pairs(item_sets, tile_size).distinct().drop("basket")


def _generate_tiled_pairs(item_sets: DataFrame, tile_size: int) -> DataFrame:
    """Pair each anchor item (flagged by ``leads``) with the less frequent items in its set.

    Anchors are hashed into row buckets and all items into column buckets of about ``tile_size``
    items each. Every tile of the resulting grid has its own join key.
    """

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.ceil(F.col(count_col) / tile_size))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_size) - 1))

    set_keys = ["basket", "partner"]
    entry = F.struct("item", "baskets")
    anchored_sets = skew_join(
        item_sets,
        item_sets.filter("leads").groupBy(*set_keys).agg(F.count("*").alias("leaders")),
        set_keys,
    )
    anchors = anchored_sets.filter("leads").select(
        *set_keys,
        entry.alias("x"),
        hash_bucket("leaders").alias("row"),
        explode_buckets("members").alias("column")
    )
    candidates = anchored_sets.select(
        *set_keys,
        entry.alias("y"),
        explode_buckets("leaders").alias("row"),
        hash_bucket("members").alias("column")
    )
    return (
        anchors.join(candidates, [*set_keys, "row", "column"])
        .filter(F.struct("y.baskets", "y.item") < F.struct("x.baskets", "x.item"))
        .select("basket", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )
