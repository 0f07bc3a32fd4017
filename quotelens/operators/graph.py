"""Groups of legal entities linked through shared traders (connected components).

Nodes are trader ids and entity ids; every counterparty row and every trade
links its trader to its entity. A trader's entities are tied to the smallest of
them, which leaves links between entities only. Every entity then points at a
smaller one of its group. In each round it looks at where its neighbours'
pointers lead in two steps, moves its own pointer and that of the entity it
pointed at to the smallest of these, and so skips ever longer stretches: rounds
grow with the logarithm of the longest chain. Labels are checkpointed to the
shared checkpoint folder, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.session import stage


def entity_edges(counterparties: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct (trader_id, entity_id) links from the master and the trades."""
    return (
        counterparties.select("trader_id", F.col("legal_entity_id").alias("entity_id"))
        .unionByName(reports.select("trader_id", "entity_id"))
        .filter(F.col("trader_id").isNotNull() & F.col("entity_id").isNotNull())
        .distinct()
    )


def entity_links(edges: DataFrame) -> DataFrame:
    """Links (entity_id, other), in both directions, that connect the same entities as their traders do."""
    least = edges.groupBy("trader_id").agg(F.min("entity_id").alias("other"))
    down = edges.join(least, "trader_id").filter("entity_id <> other").select("entity_id", "other").distinct()
    return down.unionAll(down.select("other", "entity_id")).distinct()


def _jump(links: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: (entity_id, label, held), where ``held`` is the label before."""
    ends = labels.select(F.col("entity_id").alias("label"), F.col("label").alias("end"))
    led = labels.join(ends, "label").select("entity_id", "label", "end")
    offers = links.join(led.select(F.col("entity_id").alias("other"), "end"), "other").groupBy("entity_id").agg(F.min("end").alias("offer"))
    known = led.join(offers, "entity_id", "left").withColumn("least", F.least("end", "offer"))
    own = known.select("entity_id", F.least("label", "least").alias("label"), F.col("label").alias("held"))
    pointed_at = known.select(F.col("label").alias("entity_id"), F.col("least").alias("label"), F.lit(None).cast("long").alias("held"))
    return own.unionByName(pointed_at).groupBy("entity_id").agg(F.min("label").alias("label"), F.max("held").alias("held"))


def group_labels(entities: DataFrame, links: DataFrame) -> tuple[DataFrame, int]:
    """(entity_id, label) with the smallest entity of each one's group, and the rounds it took."""
    links, rounds = stage(links), 0
    labels = entities.select("entity_id", F.col("entity_id").alias("label"))
    while True:
        jumped = stage(_jump(links, labels))
        labels, rounds = jumped.select("entity_id", "label"), rounds + 1
        if jumped.filter("label < held").isEmpty():
            return labels, rounds


def counterparty_groups(counterparties: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per entity: its group (smallest entity id in the component) and the
    numbers of distinct entities and traders in that group."""
    edges = stage(entity_edges(counterparties, reports).select(F.col("trader_id").cast("long"), F.col("entity_id").cast("long")))
    labels, _ = group_labels(edges.select("entity_id").distinct(), entity_links(edges))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_entities"))
    traders = (
        edges.join(labels, "entity_id")
        .select("label", "trader_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("group_traders"))
    )
    return labels.join(sizes, "label").join(traders, "label").select(
        F.col("entity_id").cast("long"),
        F.col("label").cast("long").alias("group_id"),
        F.col("group_entities").cast("long"),
        F.col("group_traders").cast("long"),
    )
