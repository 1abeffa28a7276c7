"""Connected groups: components of any graph, and variants linked by shared description texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.functions.text import strip_whitespace
from pricebands.plans.materialize import checkpoint_small

KEY = "phone_model_id"


def text_links(posts: DataFrame, min_chars: int = 20) -> DataFrame:
    """Edges (variant, hub) linking every variant of a shared text to that text's smallest variant.

    A text carried by k variants yields k edges to one hub instead of all k * (k - 1) / 2 pairs,
    which keeps the same connectivity. Only texts on at least two variants link anything.
    """
    text = strip_whitespace(F.col("description"))
    pairs = (
        posts.where(F.col(KEY).isNotNull() & F.col("description").isNotNull())
        .select(KEY, text.alias("_t"))
        .where(F.length("_t") >= min_chars)
        .select(KEY, F.sha2("_t", 256).alias("_t"))
        .distinct()
    )
    hubs = pairs.groupBy("_t").agg(F.min(KEY).alias("hub"), F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return pairs.join(hubs, "_t", "inner").select(KEY, "hub").distinct()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and the node itself.

    ``larger`` moves the neighbours above the node, otherwise those below it and the node. Each
    input link is (high, low); so is each output link.
    """
    if larger:
        around = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    else:
        around = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    smallest = around.groupBy("node").agg(F.min("near").alias("_m")).select(
        "node", F.least("node", "_m").alias("smallest"))
    if larger:
        moved = links.select(F.col("low").alias("node"), F.col("high").alias("near")).join(smallest, "node")
        moved = moved.select(F.col("near").alias("high"), F.col("smallest").alias("low"))
    else:
        moved = around.join(smallest, "node").select(F.col("near").alias("high"), F.col("smallest").alias("low"))
        moved = moved.unionByName(smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame, a: str = KEY, b: str = "hub") -> DataFrame:
    """The smallest member of each node's component, as ``(node, label)``.

    Alternates two steps until no link changes: every node hands its larger neighbours, and then
    its smaller ones, to the smallest node it knows. Chains halve in each round, so a chain of n
    nodes takes about log n rounds, and the number of links never grows. Nodes named only by
    edges to themselves are their own component; edges with a null end are ignored.
    """
    named = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    named = checkpoint_small(named.distinct())
    nodes = named.select(F.col("a").alias("node")).union(named.select("b")).distinct()
    links = named.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        links = checkpoint_small(_star(_star(links, larger=True), larger=False))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return nodes.join(links.select(F.col("high").alias("node"), "low"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("label"))


def text_components(posts: DataFrame, min_chars: int = 20) -> DataFrame:
    """Variants linked by reused description texts, with their component id and size."""
    labels = connected_components(text_links(posts, min_chars))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(KEY), F.col("label").alias("component_id"), "component_size"
    )
