"""Groups of cards tied together by shared devices.

A device that a few cards use links them; one that many cards use is too common to tell
anything. Rings are the connected groups of these links.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import norm_text, pct_half_up
from cardrisk.operators.segments import fraud_indicator

# Writes a table under a name and returns it as stored.
Store = Callable[[DataFrame, str], DataFrame]


def linking_devices(tx: DataFrame, identity: DataFrame, max_cards: int = 10) -> DataFrame:
    """(device_type, device_info, cards) of every device that 2 to `max_cards` cards use."""
    devices = identity.select(
        "TransactionID", norm_text("DeviceType").alias("device_type"), norm_text("DeviceInfo").alias("device_info")
    ).where("device_type IS NOT NULL AND device_info IS NOT NULL")
    users = tx.select("TransactionID", "card1").join(devices, "TransactionID")
    # Distinct pairs first, so that a device's list has one entry per card; common ones go before lists form.
    pairs = users.select("device_type", "device_info", "card1").distinct()
    few = pairs.groupBy("device_type", "device_info").count().where(F.col("count").between(2, max_cards)).drop("count")
    return pairs.join(few, ["device_type", "device_info"]).groupBy("device_type", "device_info").agg(
        F.sort_array(F.collect_list("card1")).alias("cards")
    )


def connected_groups(links: DataFrame, store: Store) -> DataFrame:
    """(node, root) of every node of `links` (a, b): the least node that it is connected to.

    In every round a node takes the least root among its own and its neighbours', then that
    root's root, so distances shrink by a factor. Each round is stored, which keeps plans
    short and lets a stopped run go on.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = store(both, "links")
    roots = store(both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")), "round-0")
    changed, number = True, 0
    while changed:
        number += 1
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near")
        )
        taken = roots.join(near, "node").select("node", F.least("root", "near").alias("to"), F.col("root").alias("before"))
        jumped = taken.join(roots.select(F.col("node").alias("to"), F.col("root").alias("further")), "to")
        stored = store(jumped.select("node", F.least("to", "further").alias("root"), "before"), f"round-{number}")
        changed = not stored.where("root != before").isEmpty()
        roots = stored.select("node", "root")
    return roots


def ring_members(devices: DataFrame, store: Store) -> DataFrame:
    """(ring_id, customer_proxy) for every card of a ring; a ring is named by its smallest card."""
    first = F.col("cards")[0]
    links = devices.select(first.alias("a"), F.explode(F.slice("cards", 2, F.size("cards"))).alias("b"))
    return connected_groups(links, store).select(F.col("root").alias("ring_id"), F.col("node").alias("customer_proxy"))


def fraud_rings(tx: DataFrame, devices: DataFrame, members: DataFrame) -> DataFrame:
    """Size, devices, money and fraud record of every ring, over all transactions of its cards."""
    cards = tx.groupBy(F.col("card1").alias("customer_proxy")).agg(
        F.count("*").alias("tx_count"),
        F.sum(fraud_indicator()).cast("long").alias("fraud_tx_count"),
        F.sum("TransactionAmt").alias("total_amount"),
    )
    sums = members.join(cards, "customer_proxy").groupBy("ring_id").agg(
        F.count("*").alias("card_count"), *[F.sum(c).alias(c) for c in cards.columns[1:]]
    )
    linking = devices.select(F.col("cards")[0].alias("customer_proxy")).join(members, "customer_proxy")
    return sums.join(linking.groupBy("ring_id").agg(F.count("*").alias("device_count")), "ring_id").select(
        "ring_id", "card_count", "device_count", "tx_count", "fraud_tx_count", "total_amount",
        pct_half_up("fraud_tx_count", "tx_count").alias("fraud_rate_pct"),
    )
