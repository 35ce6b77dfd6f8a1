"""Identity linking: device ids seen together on an event form one group.

Nodes are the distinct non-empty device ids; every event links the ids it
carries.  An event with k ids contributes k-1 edges to its smallest id (a
star), never all pairs.  Groups are the connected components, found with the
alternating Large-Star / Small-Star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014): each round is a grouped
minimum and a join, the number of rounds grows with the logarithm of the
component size, and no node's neighbourhood is ever collected in one place.
A device id that appears on a large share of all events is a key with many
edges; its joins are between plain shuffles, which adaptive execution splits.
Each round's edges are checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor be recovered from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.schema import USER_ID_PRIORITY
from adsift.session import ensure_checkpoint_dir


def device_ids() -> F.Column:
    """The distinct non-empty device ids of an event, as an array."""
    ids = F.array(*[F.nullif(F.col(c), F.lit("")) for c in USER_ID_PRIORITY])
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def star_edges(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every id, and an edge from each id of an event to the
    event's smallest id, both from one scan of the events."""
    ensure_checkpoint_dir(events.sparkSession)
    ids = events.select(device_ids().alias("ids")).where(F.size("ids") > 0)
    pairs = ids.select(F.explode("ids").alias("src"),
                       F.array_min("ids").alias("dst")).distinct().checkpoint()
    nodes = pairs.select(F.col("src").alias("device_id")).distinct()
    edges = pairs.where(F.col("src") != F.col("dst"))
    return nodes, edges


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Each edge with `m`, the smallest of its `src` and that node's neighbours.

    The minima are checkpointed, so both sides of the join are plain shuffles
    and adaptive execution can split a hub's edges over many tasks.
    """
    low = edges.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m")).checkpoint()
    return edges.join(low, "src")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return _with_minimum(both).where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """`edges` must point from the larger to the smaller node."""
    moved = _with_minimum(edges).select(F.explode(F.array(
        F.struct(F.col("dst").alias("src"), F.col("m").alias("dst")),
        F.struct("src", F.col("m").alias("dst")))).alias("e")).select("e.*")
    return moved.where(F.col("src") != F.col("dst")).distinct()


def _converged(edges: DataFrame) -> bool:
    """Every edge points from a node to a root, and every node has one root."""
    roots = edges.select(F.col("dst").alias("src")).distinct()
    if not edges.join(roots, "src", "left_semi").isEmpty():
        return False
    return edges.groupBy("src").count().where(F.col("count") > 1).isEmpty()


def component_roots(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """`node, root` for every node of `edges` (`src`, `dst`) that is not itself
    the smallest node of its connected component; `root` is that smallest node."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    for _ in range(max_rounds):
        if _converged(current):
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """`device_id, group_id` for every node; group_id is the smallest id of
    its component."""
    roots = component_roots(edges, max_rounds).withColumnRenamed("node", "device_id")
    return nodes.join(roots, "device_id", "left").select(
        "device_id", F.coalesce("root", "device_id").alias("group_id"))


def link_device_ids(events: DataFrame) -> DataFrame:
    nodes, edges = star_edges(events)
    return connected_components(nodes, edges)


def changed_groups(groups: DataFrame, new_events: DataFrame) -> DataFrame:
    """What new events change in stored `groups` (`device_id`, `group_id`): every device id that
    is new or moves, as `device_id, old_group_id, group_id` (old: null for a new id).

    Ids of an event link the groups that they belong to already, so only groups met by new events
    take part, each as a single node; the old events are not needed.
    """
    nodes, edges = star_edges(new_events)
    # Checkpointed, so that the joins are between plain shuffles and a hub's edges can be split.
    known = nodes.join(groups, "device_id", "left").checkpoint()
    group = known.select("device_id", F.coalesce("group_id", "device_id").alias("at"))
    links = edges.join(group.withColumnsRenamed({"device_id": "src", "at": "from"}), "src") \
        .join(group.withColumnsRenamed({"device_id": "dst", "at": "to"}), "dst")
    roots = component_roots(links.select(F.col("from").alias("src"), F.col("to").alias("dst")).distinct())
    moved = groups.withColumnRenamed("group_id", "old_group_id").join(
        roots.withColumnsRenamed({"node": "old_group_id", "root": "group_id"}), "old_group_id")
    added = known.where("group_id is null").select("device_id").join(
        roots.withColumnRenamed("node", "device_id"), "device_id", "left").select(
        "device_id", F.lit(None).cast("string").alias("old_group_id"), F.coalesce("root", "device_id").alias("group_id"))
    return moved.select(*added.columns).unionByName(added)
