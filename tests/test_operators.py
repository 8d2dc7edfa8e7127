"""Hierarchy, assembly expansion and interval edge cases not covered by the sample data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.by_hand.reports import chain, measure_overlap
from tests.support import assert_rows, values
from tillhouse.operators.expansion import expand_assemblies
from tillhouse.operators.hierarchy import compute_subtree_totals
from tillhouse.operators.intervals import compute_interval_coverage


def test_subtree_totals_with_deep_chains_long_cycles_and_high_fanout(spark):
    rng = random.Random(2)
    parents = {node: node - 1 for node in range(300)}
    parents |= {node: node + 1 for node in range(1000, 1200)} | {1200: 1070}
    parents |= {node: 2000 for node in range(2000, 2300)}
    parents |= {
        node: rng.choice([None, *range(3000, 3060)]) for node in range(3000, 3050)
    }
    parents |= {4000: 4001, 4001: 4002, 4002: 4003, 4003: 4000}
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(chain(parents, node), node))

    nodes = spark.createDataFrame(parents.items(), "node long, parent long")
    assert_rows(
        compute_subtree_totals(
            nodes.selectExpr("*", "node AS weight"), ["weight"]
        ).drop("parent", "weight"),
        (
            {
                "node": n,
                "ancestor_count": len(chain(parents, n)) - 1,
                "family_weight": totals[n],
            }
            for n in parents
        ),
    )


def test_subtree_totals_reject_duplicate_nodes(spark):
    rows = [(1, 2, 0), (1, 2, 0), (2, 1, 0)]
    nodes = spark.createDataFrame(rows, "node int, parent int, weight int")
    with pytest.raises(ValueError, match="unique"):
        compute_subtree_totals(nodes, ["weight"])


def test_expansion_sums_exponentially_many_paths_and_isolates_cycles(spark):
    layered_edges = [
        (f"{a}{n}", f"{b}{n + 1}", 1.0) for n in range(40) for a in "lr" for b in "lr"
    ]
    other_edges = [
        ("self", "self", 2.0),
        ("outer", "self", 1.0),
        ("outer", "salt", 1.0),
    ]
    other_edges += [
        ("soup", "nothing", 1.0),
        ("soup", "salt", 0.5),
        ("soup", "salt", 0.25),
    ]
    assemblies = {assembly for assembly, _, _ in layered_edges + other_edges} | {
        "nothing"
    }
    rows = [(*edge, edge[1] in assemblies) for edge in layered_edges + other_edges]

    base_parts, cyclic_assemblies = expand_assemblies(
        spark.createDataFrame(
            rows, "assembly string, part string, amount double, nested boolean"
        )
    )

    assert values(cyclic_assemblies, "assembly") == ["outer", "self"]
    selected_parts = base_parts.filter("assembly IN ('l0', 'outer', 'soup')")
    assert values(selected_parts, "assembly", "part", "amount", "depth") == [
        ("l0", "l40", 2.0**39, 40),
        ("l0", "r40", 2.0**39, 40),
        ("soup", "salt", 0.75, 1),
    ]


def test_operators_accept_empty_input(spark):
    nodes = spark.createDataFrame([], "node long, parent long, weight long")
    assert compute_subtree_totals(nodes, ["weight"]).collect() == []
    recipes = spark.createDataFrame(
        [], "assembly long, part long, amount double, nested boolean"
    )
    assert expand_assemblies(recipes).base_parts.collect() == []


def test_interval_coverage_matches_brute_force(spark):
    rng = random.Random(3)

    def random_interval():
        start = datetime(2025, 3, 5) + timedelta(hours=rng.randrange(200))
        return start, start + timedelta(hours=rng.choice([0.01, 1, 1, 2, 8, 60]))

    planned = [
        (rng.randrange(6), interval_id, *random_interval())
        for interval_id in range(300)
    ]
    actual = [(rng.randrange(5), *random_interval()) for _ in range(60)]
    actual += [*actual[:5], (4, datetime(1900, 1, 1), datetime(2025, 3, 6))]
    expected = []
    for planned_key, interval_id, start, end in planned:
        spans = [(a, b) for key, a, b in actual if key == planned_key]
        columns = ("id", "overlap_count", "covered_minutes", "wait_minutes")
        expected.append(
            dict(zip(columns, (interval_id, *measure_overlap(start, end, spans))))
        )

    interval_schema = "start timestamp_ntz, end timestamp_ntz"
    coverage = compute_interval_coverage(
        spark.createDataFrame(planned, f"who int, id int, {interval_schema}"),
        spark.createDataFrame(actual, f"who int, {interval_schema}"),
        ["who"],
    )
    assert_rows(coverage, expected, ignore=["who", "start", "end"])
