"""Groups of connected things, and how central each thing is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import materialize

#: Share of a node's centrality that comes from its neighbours.
DAMPING = 0.85


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) to (id, component): for each id in them the smallest id that
    it reaches.

    Every id takes the smallest label around it, then the label of that label; chains
    shorten by half each time, so the number of passes grows with their logarithm.
    """
    both = materialize(edges.union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels")
    measure = F.sum(F.col("component").cast("decimal(38,0)"))  # labels only ever fall
    last = None
    while (now := labels.agg(measure).first()[0]) != last:
        last = now
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        taken = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("component"))
        up = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        labels = materialize(taken.join(up, "component").select("id", F.least("component", "above").alias("component")), "labels")
    return labels


def centrality(groups: DataFrame, damping: float = DAMPING, error: float = 0.0005, most_steps: int = 200) -> DataFrame:
    """How central each node is in a network where nodes are linked by common groups.

    ``groups`` (group, node) has each node of a group once. The weight w(a, b) of a link is
    the number of groups with both, W(a) their sum. Centralities add up to 1 and solve
    c(a) = (1 - damping) / N + damping * sum over b of c(b) * w(a, b) / W(b), each to within
    ``error`` of its value. Groups of one node don't count. Returns node, groups, centrality.

    Links are never written out: what a node gets from a group is the group's sum less its
    own share, so a group of k nodes costs k rows. c / W is solved for by Chebyshev's
    iteration, which takes far fewer steps than repeated averaging; the largest remaining
    difference bounds the error of every node.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(groups.join(sizes, "group"), "members")
    nodes = members.groupBy("node").agg(F.sum(F.col("size") - 1).cast("double").alias("weight"), F.count("*").alias("groups"))
    nodes = materialize(nodes, "nodes")
    n, total = nodes.agg(F.count("*"), F.sum("weight")).first()
    if not n:
        return nodes.select("node", "groups", F.lit(0.0).alias("centrality"))
    own = F.lit((1 - damping) / n) / F.col("weight")
    state = nodes.withColumns({"value": F.lit(1 / total), "before": F.lit(0.0)})
    omega = 1.0
    for step in range(most_steps):
        sums = members.join(state.select("node", "value"), "node").groupBy("group").agg(F.sum("value").alias("sum"))
        got = members.join(sums, "group").groupBy("node").agg(F.sum("sum").alias("sum"))
        mean = (F.col("sum") - F.col("groups") * F.col("value")) / F.col("weight")
        new = state.join(got, "node").withColumn("target", own + F.lit(damping) * mean)
        omega = (1.0, 2 / (2 - damping**2))[step] if step < 2 else 1 / (1 - damping**2 * omega / 4)
        after = F.lit(omega) * (F.col("target") - F.col("before")) + F.col("before")
        columns = ["node", "weight", "groups"]
        state = materialize(new.select(*columns, after.alias("value"), F.col("value").alias("before"), F.abs(F.col("target") - F.col("value")).alias("gap")), "centrality")
        gap, least = state.agg(F.max("gap"), F.min("before")).first()
        if gap / (1 - damping) <= error * least:
            return state.select("node", "groups", (F.col("before") * F.col("weight")).alias("centrality"))
    raise RuntimeError(f"centralities are still {gap / least:.1e} apart after {most_steps} steps")
