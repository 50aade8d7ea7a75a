"""Connected components and invoice groups against a union-find run in plain Python."""

from __future__ import annotations

import random

import pytest

from purchaselens import jobs
from purchaselens.operators.components import connected_components
from purchaselens.plans import payment as pm
from purchaselens.plans.purchasing import group_size_distribution
from tests.conftest import data_dir


def union_find_labels(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for x in (a, b):
            parent.setdefault(x, x)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def brute_force_groups(bridge_rows):
    pairs = [(("i", inv), ("p", e, p)) for inv, e, p in bridge_rows if inv is not None]
    parent = union_find_labels(pairs)
    members = {}
    for node, root in parent.items():
        members.setdefault(root, []).append(node)
    out = {}
    for node, root in parent.items():
        if node[0] != "i":
            continue
        group = members[root]
        invoices = sorted(n[1] for n in group if n[0] == "i")
        out[node[1]] = (invoices[0], len(invoices), sum(1 for n in group if n[0] == "p"))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(7)
    pairs = [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(260)]
    # A long chain: its diameter is far above the number of rounds the method needs.
    pairs += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    pairs += [("s", "s"), ("x", "y"), ("y", "x"), ("x", "y")]
    df = spark.createDataFrame(pairs + [(None, "z"), ("w", None)], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = union_find_labels(pairs)
    want.update({"z": "z", "w": "w"})   # an edge with a null end leaves its other end alone
    assert got == want


def test_groups_on_made_up_bridge(spark):
    rows = [
        ("B", "4500", "10"), ("A", "4500", "10"), ("A", "4500", "10"),   # shared item, repeated row
        ("C", "4500", "20"), ("B", "4500", "20"),                        # chain C - B - A
        ("D", "4501", "10"),                                             # alone
        (None, "4501", "10"), (None, "4599", "10"),                      # no invoice: links nothing
        ("E", "45", "0110"), ("F", "450", "110"),                        # same concatenation, different items
    ]
    df = spark.createDataFrame(rows, "RBKPKEY string, EBELN string, EBELP string")
    got = {r.RBKPKEY: (r.group_id, r.group_invoices, r.group_items)
           for r in pm.invoice_item_groups(df).collect()}
    assert got == brute_force_groups(rows)
    assert got["C"] == ("A", 3, 2)
    assert got["E"] == ("E", 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_on_samples(spark, scale):
    folder = data_dir(scale)
    bridge = [tuple(r) for r in jobs.invoice_item_bridge(spark, folder).collect()]
    got = jobs.invoice_item_groups(spark, folder)
    assert got.columns == ["RBKPKEY", "group_id", "group_invoices", "group_items"]
    rows = {r.RBKPKEY: (r.group_id, r.group_invoices, r.group_items) for r in got.collect()}
    assert rows == brute_force_groups(bridge)


def test_group_sizes_count_each_group_once(spark):
    groups = spark.createDataFrame(
        [("a", "a", 2, 3), ("b", "a", 2, 3), ("c", "c", 1, 1), ("d", "d", 1, 1)],
        "RBKPKEY string, group_id string, group_invoices long, group_items long")
    assert sorted(map(tuple, group_size_distribution(groups).collect())) == [(1, 1, 2), (2, 3, 1)]
