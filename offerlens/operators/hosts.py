"""Host-level supply analyses: inventory, market concentration and linked hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, min_by, struct

from offerlens.functions.times import HOUR, floor_time
from offerlens.primitives.components import connected_components
from offerlens.session import checkpoint


def host_hierarchy(offers: DataFrame) -> DataFrame:
    """Count machines, listings and offer ids per side and host. Null hosts form one group."""
    return (
        offers.select("side", "host_id", "machine_id", "num_gpus", "id")
        .distinct()
        .groupBy("side", "host_id")
        .agg(
            count_distinct("machine_id").alias("n_machines"),
            count_distinct("machine_id", "num_gpus").alias("n_listings"),
            count_distinct("id").alias("n_offers"),
        )
    )


def host_concentration(asks: DataFrame) -> DataFrame:
    """Compute the largest host's share of offered GPUs and the Herfindahl index, per hour.

    A machine's offers share its GPUs, so only its largest bundle counts in each snapshot.
    """
    capacity = col("capacity")
    total = F.sum("capacity")
    return (
        asks.filter(col("host_id").isNotNull())
        .groupBy("ts", "host_id", "machine_id")
        .agg(F.max("num_gpus").alias("gpus"))
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "host_id")
        .agg(F.sum("gpus").cast("double").alias("capacity"))
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_hosts"),
            min_by("host_id", struct(-capacity, "host_id")).alias("top_host_id"),
            (F.max(capacity) / total).alias("top_share"),
            (F.sum(capacity * capacity) / (total * total)).alias("concentration"),
        )
    )


def linked_host_groups(offers: DataFrame) -> DataFrame:
    """Find connected components of hosts that share machines, labelled by their lowest host id.

    The algorithm is iterative, so calling this function triggers Spark jobs.
    """
    host_machines = checkpoint(
        offers.filter(col("host_id").isNotNull())
        .select("host_id", "machine_id")
        .distinct()
    )
    # Link each host to the machine's lowest host id to connect them without generating all pairs.
    min_hosts = host_machines.groupBy("machine_id").agg(
        F.min("host_id").alias("lowest_owner")
    )
    edges = host_machines.join(min_hosts, "machine_id")
    components = connected_components(edges, "host_id", "lowest_owner")
    members = host_machines.join(
        components, col("host_id") == col("node"), "left"
    ).select(
        "host_id", "machine_id", coalesce("component", "host_id").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("host_id").alias("n_hosts"),
        count_distinct("machine_id").alias("n_machines"),
    )
    hosts = members.select("host_id", "group_id").distinct()
    return hosts.join(group_sizes, "group_id").select(
        "host_id", "group_id", "n_hosts", "n_machines"
    )
