"""Connected components of a graph given as an edge table, by repeated contraction.

In every round each node joins the first of itself and its neighbours, in an order that is drawn anew for
the round, and all that joined the same node become one. That leaves a constant share of the nodes at
most, also of long chains, so all rounds together move only a few times the edges. Inside, nodes are
numbers. Each round is written to the shared work folder, which cuts the lineage and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import stored

_HALF = (1 << 32) - 1


def scrambled(number: Column, draw: int) -> Column:
    """A 64-bit ``number`` exchanged for another one; the same ``draw`` exchanges it back.

    This is a Feistel network whose keys read the same in both directions.
    """
    left, right = F.shiftrightunsigned(number, 32), number.bitwiseAND(F.lit(_HALF))
    for key in (2 * draw, 2 * draw + 1, 2 * draw):
        left, right = right, left.bitwiseXOR(F.xxhash64(right, F.lit(key)).bitwiseAND(F.lit(_HALF)))
    return F.shiftleft(right, 32).bitwiseOR(left)


def _contracted(links: DataFrame, draw: int) -> tuple[DataFrame, DataFrame]:
    """``node, joined`` for every node of the links ``a, b``, and the links that stay between joined nodes."""
    both = links.toDF("node", "other").unionByName(links.toDF("other", "node"))
    first = both.groupBy("node").agg(F.min(scrambled(F.col("other"), draw)).alias("first"))
    joined = stored(first.select("node", scrambled(F.least("first", scrambled(F.col("node"), draw)), draw).alias("joined")), "joined-nodes")
    ends = links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").where("x != y")
    return joined, stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node in ``edges``; ``component`` is its smallest reachable node.

    Direction, repeated edges and loops from a node to itself make no difference. Edges with a null
    end are ignored.
    """
    pairs = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("from"), F.col(b).alias("to"))
    pairs = stored(pairs.distinct(), "pairs")
    nodes = pairs.select(F.explode(F.array("from", "to")).alias("node")).distinct()
    nodes = stored(nodes.select("node", F.monotonically_increasing_id().alias("number")), "numbered-nodes")
    links = pairs.where("from != to").join(nodes.toDF("from", "a"), "from").join(nodes.toDF("to", "b"), "to").select("a", "b")
    links = stored(links, "links")
    rounds = []
    while not links.isEmpty():
        joined, links = _contracted(links, len(rounds))
        rounds.append(joined)
    last = rounds.pop() if rounds else nodes.select(F.col("number").alias("node"), F.col("number").alias("joined"))
    while rounds:
        further = last.toDF("joined", "further")
        last = stored(rounds.pop().join(further, "joined", "left").select("node", F.coalesce("further", "joined").alias("joined")), "joined-nodes")
    # Nodes that are linked only to themselves are in no round.
    groups = nodes.join(last.toDF("number", "joined"), "number", "left").select("node", F.coalesce("joined", "number").alias("group"))
    groups = stored(groups, "groups")
    smallest = groups.groupBy("group").agg(F.min("node").alias("component"))
    return stored(groups.join(smallest, "group").select("node", "component"), "components")
