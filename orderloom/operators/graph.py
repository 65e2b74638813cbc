"""Graph algorithms implemented as iterative joins, checkpointed to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.operators.joins import join_lookup, join_salted
from orderloom.sources.scratch import IterationCheckpoint, materialize

# Above this out-degree, a node's links are salted into buckets (lanes) of about this size and joined separately.
LINKS_PER_LANE = 8192

_STEPS_PER_WRITE = 5


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, starting from uniform scores that sum to 1.

    ``nodes`` has one row per ``node``, and ``links`` has one row per ``source`` and ``target`` with a
    positive ``weight``. Dangling nodes (no outgoing links) distribute their score evenly across all nodes.
    """
    transitions = materialize(
        salt_links(materialize(_build_transition_matrix(nodes, links, damping)))
    )
    # Start with all mass on the null teleport node, so the first step yields the uniform initial scores.
    teleport = transitions.where(col("source").isNull() & col("target").isNull())
    scores = teleport.select(
        col("target").alias("node"), "lanes", lit(1.0).alias("score")
    )
    checkpoint = IterationCheckpoint()
    exploded_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("node_lane")
    join_condition = col("source").eqNullSafe(col("node")) & (
        col("lane") == col("node_lane")
    )
    for step in range(iterations + 1):
        scores = (
            transitions.join(
                scores.select("node", "score", exploded_salts), join_condition
            )
            .groupBy(col("target").alias("node"), "lanes")
            .agg(F.sum(col("score") * col("share")).alias("score"))
        )
        if step and step % _STEPS_PER_WRITE == 0:
            scores = checkpoint.advance(scores)
    return scores.dropna(subset="node").drop("lanes")


def salt_links(links: DataFrame) -> DataFrame:
    """Add a salt for the ``source`` (``lane``) and the salt count of the ``target`` (``lanes``) to materialized links.

    Joining on source and salt avoids hot keys. Each link carries its target's salt count, so values sent
    along it can be replicated for the next iteration without another lookup. Null is treated as a regular node.
    """
    join_keys = {
        endpoint: xxhash64(col(endpoint).cast("string")).alias("hub")
        for endpoint in ("source", "target")
    }
    salt_counts = links.groupBy(join_keys["source"]).agg(
        ceil(count("*") / LINKS_PER_LANE).alias("lanes")
    )
    hubs = materialize(salt_counts.where(col("lanes") > 1))

    def add_salt_count(df: DataFrame, endpoint: str) -> DataFrame:
        return (
            join_lookup(df.select("*", join_keys[endpoint]), hubs, "hub")
            .drop("hub")
            .fillna({"lanes": 1})
        )

    salted_links = add_salt_count(links, "source").withColumn(
        "lane", pmod(xxhash64("target"), "lanes")
    )
    return add_salt_count(salted_links.drop("lanes"), "target")


def _build_transition_matrix(
    nodes: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``source`` to each ``target``.

    The null node is a virtual teleport node: it holds the score mass that will not follow a link and
    redistributes it uniformly. Each iteration then needs just one join and one sum, with no global aggregate.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    link_transitions = links.join(out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    from_teleport = nodes.select(
        lit(None), "node", 1 / nodes.select(count("*")).scalar()
    )
    to_nodes = link_transitions.union(from_teleport)
    teleport_share = col("share") * when(col("outgoing").isNull(), 1).otherwise(
        1 - damping
    )
    to_teleport = (
        to_nodes.join(
            out_weights.withColumnRenamed("source", "target"), "target", "left"
        )
        .groupBy("source")
        .agg(lit(None), F.sum(teleport_share))
    )
    return to_nodes.union(to_teleport)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, given undirected ``source``-``target`` links.

    The minimum node, the ``root``, has no row of its own. The algorithm alternates large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    so even a long chain converges in a logarithmic number of iterations.
    """
    endpoints = greatest("source", "target").alias("high"), least(
        "source", "target"
    ).alias("low")
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(
        links.where(col("source") != col("target")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(checkpoint.advance(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_salted(edges, _find_min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_salted(edges, _find_min_neighbours(edges, "high"), "high")
    relinked_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        relinked_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lower")
    )
    return degrees.where(col("has_lower") & (col("degree") > 1)).isEmpty()
