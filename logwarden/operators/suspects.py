"""Analysis of quarantined requests: payload patterns and coordinated attack campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    substring_index,
    when,
)

from logwarden.functions.text import punctuation_shape, text_key
from logwarden.operators.access_log import extract_quarantined_payloads
from logwarden.operators.graph import connected_components
from logwarden.operators.joins import lookup_join


def payload_shapes(quarantined: DataFrame) -> DataFrame:
    """Group quarantined payloads by punctuation pattern, keeping the earliest as an ``example``."""
    return (
        extract_quarantined_payloads(quarantined)
        .groupBy(punctuation_shape("payload").alias("shape"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("payload").alias("n_payloads"),
            count_distinct("ip").alias("n_ips"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            min_by("payload", "seq").alias("example"),
        )
    )


def attack_campaigns(quarantined: DataFrame) -> DataFrame:
    """Group IPs into connected components by shared payloads, using the lowest IP as the ``campaign`` ID.

    The graph is bipartite (IPs and payloads), so a payload sent by many IPs adds one edge per IP
    rather than one per pair of IPs.
    """
    edges = extract_quarantined_payloads(quarantined).select(
        concat(lit("ip "), "ip").alias("source"),
        concat(lit("payload "), text_key(col("payload"))).alias("target"),
    )
    node = col("node")
    members = connected_components(edges.distinct()).select(
        "component",
        when(node.startswith("ip "), substring_index(node, " ", -1)).alias("ip"),
    )
    campaigns = members.groupBy("component").agg(
        F.min("ip").alias("campaign"),
        count("ip").alias("n_ips"),
        count_if(col("ip").isNull()).alias("n_payloads"),
    )
    return lookup_join(members.dropna(subset=["ip"]), campaigns, ["component"]).drop(
        "component"
    )
