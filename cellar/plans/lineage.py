"""Family-tree jobs over ``child parent`` edge lines.

Path joins (grandparent, great-grandparent) are plain joins: adaptive execution splits a parent with a
large share of all child lines over many tasks. The
ancestor closure is a semi-naive iteration: each round joins only the newly found pairs to the
edges, removes pairs already known, and stops when a round finds nothing. Each round's result is
checkpointed to the shared folder, so lineage stays short and a lost executor reruns one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.components import connected_components
from cellar.session import ensure_checkpoint_dir, read_table, stored, work_path
from cellar.sources import records
from cellar.sources.sinks import write_pairs_with_header

EDGE_FIELDS_SQL = """
WITH split AS (
  SELECT line_id, file_name, list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM edge_lines
), e AS (
  SELECT line_id, file_name, f[1] AS child, f[2] AS parent FROM split WHERE len(f) >= 2 AND f[1] <> 'child'
), de AS (SELECT DISTINCT child, parent FROM e)
"""


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def ingest_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every edge line, and return the typed table of the well-formed ones as it was stored."""
    path = work_path(spark, "edges")
    return land_edges(edge_lines(spark, tables_dir), f"{path}/table", f"{path}/quarantine")


INGEST_EDGE_LINES_SQL = EDGE_FIELDS_SQL + "SELECT line_id, file_name, child, parent FROM e"


def land_edges(edge_lines_df: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed edge table and the malformed lines to new folders; returns the table.

    Headers are dropped, not quarantined.
    """
    parsed = records.parse_edges(edge_lines_df)
    bad = parsed.where(F.col(records.REASON) == "too_few_fields").select("line_id", "value", records.REASON)
    bad.write.parquet(quarantine_path)
    records.accepted(parsed).select("line_id", "file_name", "child", "parent").write.parquet(table_path)
    return edge_lines_df.sparkSession.read.parquet(table_path)


def two_hop(edges: DataFrame) -> DataFrame:
    """(grandchild, grandparent) for every pair of edges a, b with a.parent = b.child."""
    lower = edges.select(F.col("child").alias("grandchild"), F.col("parent").alias("_mid"))
    upper = edges.select(F.col("child").alias("_mid2"), F.col("parent").alias("grandparent"))
    return lower.join(upper, F.col("_mid") == F.col("_mid2")).select("grandchild", "grandparent")


def grandparent_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per two-edge path from a person up to a grandparent; also written to ``<out>/text``.

    Duplicates and loops are kept.
    """
    return run_grandparent_pairs(edge_lines(spark, tables_dir), f"{out or work_path(spark, 'grandparents')}/text")


GRANDPARENT_PAIRS_SQL = EDGE_FIELDS_SQL + """
SELECT a.child AS grandchild, b.parent AS grandparent FROM e a JOIN e b ON a.parent = b.child
"""


def run_grandparent_pairs(edge_lines_df: DataFrame, out_path: str) -> DataFrame:
    """Batch job: one header line 'grandchild<TAB>grandparent' per part file, then the rows, which are returned."""
    pairs = stored(two_hop(records.edges(edge_lines_df).select("child", "parent")), "grandparents")
    write_pairs_with_header(pairs, ["grandchild", "grandparent"], ["grandchild", "grandparent"], out_path)
    return pairs


def great_grandparent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per three-edge path a -> b -> c: (a.child, c.parent)."""
    e = records.edges(edge_lines(spark, tables_dir)).select("child", "parent")
    two = two_hop(e).select(F.col("grandchild").alias("great_grandchild"), F.col("grandparent").alias("_mid"))
    top = e.select(F.col("child").alias("_mid2"), F.col("parent").alias("great_grandparent"))
    return two.join(top, F.col("_mid") == F.col("_mid2")).select("great_grandchild", "great_grandparent")


GREAT_GRANDPARENT_PAIRS_SQL = EDGE_FIELDS_SQL + """
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM e a JOIN e b ON a.parent = b.child JOIN e c ON b.parent = c.child
"""


def family_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that are a parent but never a child, with their number of distinct children."""
    e = records.edges(edge_lines(spark, tables_dir)).select("child", "parent")
    kids = e.groupBy(F.col("parent").alias("name")).agg(F.count_distinct("child").alias("children"))
    as_child = e.select(F.col("child").alias("name")).distinct()
    return kids.join(as_child, "name", "left_anti")


FAMILY_ROOTS_SQL = EDGE_FIELDS_SQL + """
SELECT parent AS name, count(DISTINCT child)::BIGINT AS children FROM e
WHERE parent NOT IN (SELECT child FROM e) GROUP BY parent
"""


def parent_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: distinct children, distinct parents, and child lines naming it as parent."""
    e = records.edges(edge_lines(spark, tables_dir)).select("child", "parent")
    down = e.groupBy(F.col("parent").alias("name")).agg(
        F.count_distinct("child").alias("children"), F.count(F.lit(1)).alias("child_lines")
    )
    up = e.groupBy(F.col("child").alias("name")).agg(F.count_distinct("parent").alias("parents"))
    both = down.join(up, "name", "full")
    return both.select(
        "name",
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
        F.coalesce("parents", F.lit(0)).cast("bigint").alias("parents"),
        F.coalesce("child_lines", F.lit(0)).cast("bigint").alias("child_lines"),
    )


PARENT_FAN_OUT_SQL = EDGE_FIELDS_SQL + """, names AS (SELECT child AS name FROM e UNION SELECT parent FROM e)
SELECT n.name,
       (SELECT count(DISTINCT child) FROM e WHERE e.parent = n.name)::BIGINT AS children,
       (SELECT count(DISTINCT parent) FROM e WHERE e.child = n.name)::BIGINT AS parents,
       (SELECT count(*) FROM e WHERE e.parent = n.name)::BIGINT AS child_lines
FROM names n
"""


def closure(edges: DataFrame, max_rounds: int | None = None, people: DataFrame | None = None) -> DataFrame:
    """(descendant, ancestor, depth) for every ancestor reachable upward, with the fewest edges.

    With ``people`` (a column ``name``), only their ancestors are sought.

    Semi-naive: the frontier holds pairs first found in the last round; only it is joined to the
    edges, and pairs seen before are removed with an anti-join. Rounds stop when nothing is new,
    which happens after at most (longest shortest path) rounds, cycles included.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("child", "parent").distinct().checkpoint(eager=True)
    start = e if people is None else e.join(people, e.child == people.name, "left_semi")
    frontier = start.select(
        F.col("child").alias("descendant"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")
    ).checkpoint(eager=True)
    levels = [frontier]
    depth = 1
    while max_rounds is None or depth < max_rounds:
        known = levels[0] if len(levels) == 1 else _union_all(levels)
        step = (
            frontier.join(e, frontier.ancestor == e.child)
            .select("descendant", F.col("parent").alias("ancestor"))
            .distinct()
        )
        fresh = step.join(known.select("descendant", "ancestor"), ["descendant", "ancestor"], "left_anti")
        depth += 1
        fresh = fresh.withColumn("depth", F.lit(depth)).checkpoint(eager=True)
        if fresh.isEmpty():
            break
        levels.append(fresh)
        frontier = fresh
    return _union_all(levels).withColumn("depth", F.col("depth").cast("int"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (descendant, ancestor) pair with the fewest generations between them."""
    return closure(records.edges(edge_lines(spark, tables_dir)).select("child", "parent"))


def edges_near_loops(edges: DataFrame) -> DataFrame:
    """The distinct edges left after repeatedly removing people without a parent or without a child.

    Every loop stays whole, and in a family without loops nothing stays.
    """
    left = stored(edges.select("child", "parent").distinct(), "loop-edges")
    while True:
        parents, children = left.select(F.col("parent").alias("child")).distinct(), left.select(F.col("child").alias("parent")).distinct()
        fewer = stored(left.join(parents, "child", "left_semi").join(children, "parent", "left_semi"), "loop-edges")
        if fewer.count() == left.count():
            return fewer
        left = fewer


def ancestry_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that are their own ancestor, with the length of their shortest loop."""
    c = closure(edges_near_loops(records.edges(edge_lines(spark, tables_dir))))
    return c.where(F.col("descendant") == F.col("ancestor")).select(
        F.col("descendant").alias("name"), F.col("depth").alias("cycle_length")
    )


def family_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone linked by any chain of parents and children, under the smallest name among them."""
    people = connected_components(records.edges(edge_lines(spark, tables_dir)), "child", "parent")
    sizes = people.groupBy("component").agg(F.count("*").alias("members"))
    return people.join(sizes, "component").select(F.col("node").alias("person"), F.col("component").alias("family"), "members")


def related_couples(edges: DataFrame) -> DataFrame:
    """``parent_a, parent_b, children, distance, ancestor`` for parents of a common child with a common ancestor.

    Everyone is their own ancestor at distance 0. The nearest common ancestor has the smallest sum of
    both distances; ties go to the smallest name. Only ancestors of such parents are sought.
    """
    e = stored(edges.select("child", "parent").distinct(), "family-edges")
    a, b = e.select("child", F.col("parent").alias("parent_a")), e.select("child", F.col("parent").alias("parent_b"))
    together = a.join(b, "child").where("parent_a < parent_b").groupBy("parent_a", "parent_b").agg(F.count("*").alias("children"))
    couples = stored(together, "couples")
    people = stored(couples.select(F.explode(F.array("parent_a", "parent_b")).alias("name")).distinct(), "couple-members")
    above = closure(e, people=people).where("descendant <> ancestor")
    lines = stored(above.unionByName(people.select(F.col("name").alias("descendant"), F.col("name").alias("ancestor"), F.lit(0).alias("depth"))), "couple-ancestors")
    nearest = (
        couples.join(lines.toDF("parent_a", "ancestor", "up_a"), "parent_a")
        .join(lines.toDF("parent_b", "ancestor", "up_b"), ["parent_b", "ancestor"])
        .groupBy("parent_a", "parent_b", "children")
        .agg(F.min(F.struct((F.col("up_a") + F.col("up_b")).alias("distance"), "ancestor")).alias("nearest"))
    )
    return nearest.select("parent_a", "parent_b", "children", "nearest.distance", "nearest.ancestor")


def related_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parents of a common child who are themselves related, with their nearest common ancestor."""
    return related_couples(records.edges(edge_lines(spark, tables_dir)))
