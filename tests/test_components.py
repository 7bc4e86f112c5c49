from cellar.plans import lineage
from cellar.sources import records
from cellar.operators import components
from cellar.operators.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (50, 50), (None, 3), (3, None)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 120)} | {(50, 50)}


def test_every_round_halves_a_long_chain_or_nearly(spark):
    """Each round moves all links that are left, so their number must fall fast."""
    links, left = spark.range(2000).selectExpr("id a", "id + 1 b"), 2001
    for draw in range(2):
        joined, links = components._contracted(links, draw)
        assert joined.count() == left
        left = joined.select("joined").distinct().count()
        assert links.count() == left - 1 < 0.65 * joined.count()


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()


def test_families_are_the_groups_of_linked_people(spark, odd):
    edges = [(r.child, r.parent) for r in records.edges(lineage.edge_lines(spark, odd)).collect()]
    group = {name: {name} for edge in edges for name in edge}
    for a, b in edges:
        if group[a] is not group[b]:
            small, large = sorted((group[a], group[b]), key=len)
            large |= small
            group.update(dict.fromkeys(small, large))
    expected = {name: (min(names, key=str.encode), len(names)) for name, names in group.items()}
    assert {r.person: (r.family, r.members) for r in lineage.family_groups(spark, odd).collect()} == expected
