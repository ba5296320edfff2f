"""Connected components by graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reuse import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its component's smallest node (``component``) and ``size``."""
    labels = label_components(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, ["label"]).select(
        "node", "component", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the edges ``(a, b)`` a ``label``: the representative node of its component.

    Each iteration relabels every node with the minimum of itself and its neighbours, until no edges remain. Natural
    node order contracts a star centred on its smallest node in one iteration, but barely shortens a sorted path. Every
    third iteration therefore orders nodes by a reseeded hash, which shrinks any graph by a constant factor. Self-loops
    and edges with a null endpoint are ignored.
    """
    edges = stored(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = stored(_min_neighbour_labels(edges, len(mappings)))
        mappings.append(mapping)
        for end in ("a", "b"):
            edges = (
                join_lookup(edges, mapping.toDF(end, "label"), [end])
                .withColumn(end, F.col("label"))
                .drop("label")
            )
        edges = stored(_normalize_edges(edges))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(mapping, labels.toDF("label", "final"), ["label"], "left")
        # A component fully contracted in this iteration keeps its label, which cannot collide with a remaining node's.
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return stored(labels) if mappings else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(iteration), node_col)
            if iteration % 3 == 2
            else F.col(node_col)
        )

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("end")
        )
        .groupBy("node")
        .agg(F.min_by("end", sort_key("end")).alias("label"))
    )
