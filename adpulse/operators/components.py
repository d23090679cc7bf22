"""Connected components of device identifiers (identity linking).

Nodes are non-blank device IDs; IDs on the same event are linked.  Each
event links its IDs to its smallest ID (a star, never all pairs), and the
components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is a grouped minimum and a join, so a high-degree ID is combined
map-side instead of being gathered in one task; every round's edges are
checkpointed to the shared folder to cut lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank
from adpulse.schema import USER_KEY_COLUMNS


def event_id_sets(events: DataFrame) -> DataFrame:
    """``ids``: the distinct non-blank device IDs of each event."""
    ids = F.array(*[F.when(non_blank(F.col(c)), F.col(c)) for c in USER_KEY_COLUMNS])
    return events.select(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())).alias("ids")) \
        .where(F.size("ids") > 0)


def id_graph(events: DataFrame):
    """``(nodes, edges)``: every ID once, and one edge from each event's
    smallest ID to each of its other IDs (as ``u < v``, with repeats)."""
    sets = event_id_sets(events)
    nodes = sets.select(F.explode("ids").alias("id")).distinct()
    star = sets.select(F.array_min("ids").alias("u"), F.explode("ids").alias("v")).where(F.col("u") != F.col("v"))
    return nodes, star


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


# Neighbours from which on a node's edges are spread over several tasks, and
# over how many.
HUB_EDGES = 50_000
HUB_SPREAD = 64


def _with_smallest(edges: DataFrame, smallest: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``edges`` with ``m`` from ``smallest`` (``u``, ``m``, ``n`` edges).

    The edges of a node with very many neighbours would meet in one task.
    Such nodes are few, at most one per ``hub_edges`` edges, so they are
    repeated for every spread number, which all edges carry.
    """
    part = F.pmod(F.hash("v"), F.lit(HUB_SPREAD))
    smallest = smallest.checkpoint()
    hubs = smallest.where(F.col("n") >= hub_edges)
    if hubs.isEmpty():
        return edges.join(smallest.drop("n"), "u")
    spread = hubs.select(
        "u", "m", F.explode(F.sequence(F.lit(0), F.lit(HUB_SPREAD - 1))).alias("_part"))
    busy = edges.withColumn("_part", part).join(spread, ["u", "_part"]).select("u", "v", "m")
    return busy.unionByName(edges.join(smallest.where(F.col("n") < hub_edges).drop("n"), "u").select("u", "v", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every neighbour larger than a node to the node's smallest
    neighbour (or the node itself)."""
    sym = _symmetric(edges)
    mins = sym.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"), F.count("*").alias("n"))
    return (_with_smallest(sym.where(F.col("v") > F.col("u")), mins)
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them (with repeats)."""
    sym = _symmetric(edges)
    lower = sym.where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    leaves = _with_smallest(lower, mins).where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = mins.select("u", F.col("m").alias("v"))
    return leaves.unionByName(centres)


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _hang(edges: DataFrame):
    """``(parents, core)``: the smallest neighbour ``m`` of every ID ``u`` that has a
    smaller one, and the edges that still matter for which IDs belong together.

    An ID with smaller neighbours only is a leaf once it hangs on the smallest of them
    and the others are linked to that one, so it can sit out the rounds.
    """
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    parents = down.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).checkpoint()
    shared = _with_smallest(down, parents.where(F.col("n") > 1)).where(F.col("v") != F.col("m")).select("m", "v")
    inner = parents.join(edges.select("u").distinct(), "u", "left_semi").select("m", F.col("u").alias("v"))
    return parents.select("u", "m"), shared.unionByName(inner).withColumnRenamed("m", "u")


def _star_rounds(edges: DataFrame, max_rounds: int) -> DataFrame:
    """Large-star and small-star rounds until every component is a star around its smallest node."""
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _canonical(_small_star(_large_star(current))).checkpoint()
        # Both are sets of distinct edges: equal sizes plus no new edge means
        # the round changed nothing (one anti-join instead of two).
        same = nxt.count() == current.count() and \
            nxt.join(current, ["u", "v"], "left_anti").limit(1).count() == 0
        current = nxt
        if same:
            return current
    raise RuntimeError("components did not converge in {0} rounds".format(max_rounds))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 256) -> DataFrame:
    """``(id_value, component)``: each node and the smallest node of its
    component.  Leaves are set aside first, so the rounds only carry the links
    between their centres.  Rounds stop when a round leaves the edge set
    unchanged; the algorithm needs O(log^2 n) rounds, and ``max_rounds`` only
    guards against a runaway job (it raises, it never returns a partial answer)."""
    parents, core = _hang(_canonical(edges).checkpoint())
    # In the stars that remain, a node's only smaller neighbour is the smallest of all.
    centres = _star_rounds(core, max_rounds).select(F.col("v").alias("parent"), F.col("u").alias("centre"))
    hung = nodes.join(parents, nodes["id"] == parents["u"], "left") \
        .select("id", F.coalesce("m", "id").alias("parent"))
    return hung.join(centres, "parent", "left").select(
        F.col("id").alias("id_value"), F.coalesce("centre", "parent").alias("component"))
