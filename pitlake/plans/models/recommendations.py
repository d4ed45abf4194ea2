"""Service recommendations using item-based collaborative filtering."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from pitlake.operators.ordered import GroupSum, OrderedGroups, RunningSum
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.customers.baskets import filter_purchases
from pitlake.sources.workspace import materialize

# Prior strength, in orders: co-purchase evidence beyond this outweighs overall popularity.
_PRIOR_ORDERS = 20
# These joins have high fan-out, so hot keys (fleets, best sellers) are salted at a low threshold.
_ROWS_PER_SALT = 2_000
# Limit task memory to one customer block, one affinity tile and one batch of their products.
_HOLDINGS_PER_BLOCK = 25_000
_AFFINITIES_PER_TILE = 500_000
_PRODUCTS_AT_ONCE = 200_000


def recommend_services(orders: DataFrame, cutoff: date, places: int = 3) -> DataFrame:
    """Return each customer's top ``places`` unpurchased services, using orders before the cutoff.

    A service's score is its log popularity plus its affinity with the customer's purchases.
    Services without affinity rank by popularity, so for a customer who has bought k services only
    the k + places most popular can qualify. The result is exact without scoring every
    customer-service pair.
    """
    past_purchases = filter_purchases(orders).where(col("data_entrada") < cutoff)
    history = materialize(past_purchases.groupBy("cliente_id", "servico").count())
    services = materialize(_rank_services_by_popularity(history))
    customer_totals = history.groupBy("cliente_id").agg(
        F.sum("count").alias("orders"), F.count("*").alias("owned")
    )
    interactions = materialize(
        skew_aware_join(
            skew_aware_join(history, services, ["servico"]),
            customer_totals,
            ["cliente_id"],
        ).select("cliente_id", "item", "share", "count", "orders", "owned")
    )
    # To qualify on popularity alone, a service must be within `places` ranks of the top or of a
    # purchased service.
    popular_candidates = (
        interactions.unionByName(
            customer_totals.withColumn("item", lit(0)), allowMissingColumns=True
        )
        .where(col("item") < col("owned") + places)
        .withColumn("item", explode(sequence(col("item") + 1, col("item") + places)))
        .select("cliente_id", "item")
    )
    candidates = (
        _compute_top_affinity_scores(
            interactions, materialize(_compute_affinities(interactions)), places
        )
        .unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(
            interactions.select("cliente_id", "item", "count"), allowMissingColumns=True
        )
        .groupBy("cliente_id", "item")
        .agg(zeroifnull(F.sum("bonus")).alias("bonus"), F.sum("count").alias("bought"))
        .where(col("bought").isNull())
    )
    score = log("share") + col("bonus")
    rank_window = Window.partitionBy("cliente_id").orderBy(score.desc(), "item")
    return (
        skew_aware_join(candidates, services, ["item"])
        .select("cliente_id", row_number().over(rank_window).alias("place"), "servico")
        .where(col("place") <= places)
    )


def _rank_services_by_popularity(history: DataFrame) -> DataFrame:
    """Return each service's ``share`` of orders and its popularity rank, used as ``item`` ID."""
    negated_count = col("behind")
    totals = history.groupBy("servico").agg((-F.sum("count")).alias("behind"))
    ranked = OrderedGroups.of(totals, [], ["behind", "servico"]).measure(
        item=RunningSum(lit(1)), overall=GroupSum(negated_count)
    )
    return ranked.rows.select(
        "servico", "item", (negated_count / col("overall")).alias("share")
    )


def _compute_affinities(interactions: DataFrame) -> DataFrame:
    """What each purchase says for the other services that its buyers also buy.

    A customer's evidence is divided by their orders, so that a fleet does not drown all tastes.
    """
    count = col("count")
    total_orders = col("orders")
    other_items = interactions.select("cliente_id", "item", "share", count).toDF(
        "cliente_id", "other", "other_share", "other_count"
    )
    cooccurrence = F.sum(count / total_orders * col("other_count") / col("other_share"))
    return (
        skew_aware_join(
            interactions, other_items, ["cliente_id"], rows_per_salt=_ROWS_PER_SALT
        )
        .where(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(
            log1p(cooccurrence / _PRIOR_ORDERS).alias("affinity"),
            log(F.max("other_share")).alias("popularity"),
        )
    )


def _compute_top_affinity_scores(
    interactions: DataFrame, affinities: DataFrame, places: int
) -> DataFrame:
    """Return the total affinity ``bonus`` of each customer's top unpurchased services per tile.

    Customer blocks are cogrouped with tiles of candidate services, each side pruned to the rows
    the other needs. The products, one per purchase and related service, are summed and ranked
    within each task. Dropping the other services is safe: each ranks below ``places`` others even
    with its bonus, which is never negative.
    """
    num_blocks = interactions.count() // _HOLDINGS_PER_BLOCK + 1
    num_tiles = affinities.count() // _AFFINITIES_PER_TILE + 1
    block = pmod(xxhash64("cliente_id"), lit(num_blocks)).alias("block")
    interactions = interactions.select(block, "cliente_id", "item", "count", "orders")
    affinities = affinities.withColumn("tile", col("other") % num_tiles)
    tile_items = affinities.select(
        "tile", explode(array("item", "other")).alias("item")
    ).distinct()
    block_items = interactions.select("block", "item").distinct()
    grouped_interactions, grouped_affinities = (
        df.toDF(*df.columns).groupBy("block", "tile")
        for df in (
            skew_aware_join(interactions, tile_items, ["item"]),
            skew_aware_join(
                affinities, block_items, ["item"], rows_per_salt=_ROWS_PER_SALT
            ),
        )
    )

    def select_top_candidates(purchases: pa.Table, tile: pa.Table) -> pa.Table:
        joined = purchases.join(tile, "item", join_type="inner", use_threads=False)
        affinity, count, total_orders = (
            joined[name].to_numpy() for name in ("affinity", "count", "orders")
        )
        candidates = (
            joined.append_column(
                "bonus", pa.array(affinity * count / np.sqrt(total_orders))
            )
            .group_by(["buyer", "other", "popularity"], use_threads=False)
            .aggregate([("bonus", "sum")])
            .join(
                purchases,
                ["buyer", "other"],
                ["buyer", "item"],
                "left anti",
                use_threads=False,
            )
        )
        buyer, candidate_item, popularity, bonus = (
            candidates[name].to_numpy()
            for name in ("buyer", "other", "popularity", "bonus_sum")
        )
        sort_indices = np.lexsort((candidate_item, -(popularity + bonus), buyer))
        ranks = np.arange(len(sort_indices)) - np.searchsorted(
            buyer[sort_indices], buyer[sort_indices]
        )
        return candidates.take(sort_indices[ranks < places])

    def score_cogroup(purchases: pa.Table, tile: pa.Table) -> pa.Table:
        purchases, tile = purchases.sort_by("item"), tile.drop_columns(
            ["block", "tile"]
        )
        encoded_customers = purchases["cliente_id"].combine_chunks().dictionary_encode()
        purchases = purchases.select(["item", "count", "orders"]).append_column(
            "buyer", encoded_customers.indices
        )
        buyer = purchases["buyer"].to_numpy()
        item = purchases["item"].to_numpy()
        source_items = np.sort(tile["item"].to_numpy())
        match_counts = np.searchsorted(source_items, item, "right") - np.searchsorted(
            source_items, item
        )
        batch_ids = (np.bincount(buyer, match_counts).cumsum() // _PRODUCTS_AT_ONCE)[
            buyer
        ]
        candidates = pa.concat_tables(
            select_top_candidates(purchases.filter(batch_ids == batch_id), tile)
            for batch_id in np.unique(batch_ids)
        )
        customer_ids = encoded_customers.dictionary.take(candidates["buyer"])
        return pa.table(
            {
                "cliente_id": customer_ids,
                "item": candidates["other"],
                "bonus": candidates["bonus_sum"],
            }
        )

    schema = interactions.select(
        "cliente_id", "item", lit(None).cast("double").alias("bonus")
    ).schema
    return grouped_interactions.cogroup(grouped_affinities).applyInArrow(
        score_cogroup, schema
    )
