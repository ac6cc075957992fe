"""Connected components of sensors linked by shared gateways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.operators.skew import lookup_join, with_group_aggregates
from hivegauge.persistence.workspace import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``root`` with ``node > root``. Uses the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and even a long chain converges in about log n iterations.
    """
    node = F.col("node")
    root = F.col("root")
    smallest = F.col("smallest")
    min_neighbour_agg = {"smallest": F.min("root")}
    edges = checkpoint(edges.distinct())
    n_edges = edges.count()
    while not _is_star_forest(edges):
        # Large star: link each node's larger neighbours to the smallest in its neighbourhood.
        bidirectional_edges = edges.union(edges.select("root", "node"))
        edges = checkpoint(
            with_group_aggregates(
                bidirectional_edges, ["node"], min_neighbour_agg, 2 * n_edges
            )
            .filter(root > node)
            .select(root.alias("node"), F.least(node, smallest).alias("root"))
        )
        # Small star: link each node and its smaller neighbours to the smallest of them.
        relinked_node = F.when(root == smallest, node).otherwise(root)
        edges = checkpoint(
            with_group_aggregates(edges, ["node"], min_neighbour_agg, n_edges)
            .select(relinked_node.alias("node"), smallest.alias("root"))
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("n") > 1)).isEmpty()


def group_connected_sensors(
    readings: DataFrame, key: str, gateway_col: str
) -> DataFrame:
    """Return one row per sensor with its group id and the group's sensor, gateway and row counts.

    The group id is the smallest sensor in the component. To avoid generating sensor pairs, each
    gateway is represented by its smallest sensor, and only sensors that use several gateways add
    edges between these representatives.
    """
    pairs = checkpoint(
        readings.filter(F.col(key).isNotNull()).groupBy(key, gateway_col).count()
    )
    gateways = checkpoint(
        pairs.dropna().groupBy(gateway_col).agg(F.min(key).alias("node"))
    )
    links = checkpoint(lookup_join(pairs, gateways, [gateway_col], [key]))
    links = checkpoint(with_group_aggregates(links, [key], {"root": F.min("node")}))
    roots = find_connected_components(
        links.filter(F.col("node") > F.col("root")).select("node", "root")
    )

    sensors = links.groupBy(key).agg(
        F.coalesce(F.min("root"), F.col(key)).alias("node"),
        F.count_if(F.col("node") == F.col(key)).alias("represents"),
        F.sum("count").alias("own_rows"),
    )
    members = lookup_join(sensors, roots, ["node"], [key]).withColumn(
        "group_id", F.coalesce("root", "node")
    )
    group_aggs = {
        "n_sensors": F.count("*"),
        "n_gateways": F.sum("represents"),
        "n_rows": F.sum("own_rows"),
    }
    grouped = with_group_aggregates(checkpoint(members), ["group_id"], group_aggs)
    return grouped.select(key, "group_id", *group_aggs)
