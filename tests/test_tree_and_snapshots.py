"""Tree flattening and snapshot application on made-up rows."""

import pytest

from tidemark.operators.relate import flatten_tree


def test_tree_keeps_reachable_nodes_and_reports_the_rest(spark):
    # Made-up asset rows: a root with two levels, a node whose parent lost its
    # id, an orphan, a two-node cycle and a repeated row.
    rows = [("r", "Site ", None), ("a", "area", "r"), ("b", "Line", "a"), ("b", "Line", "a"),
            (None, "lost", "r"), ("c", "under lost", "gone"), ("x", "cyc1", "y"), ("y", "cyc2", "x"),
            ("r2", "Other", "")]
    nodes = spark.createDataFrame(rows, "id string, name string, parent string")
    flat, left_out = flatten_tree(nodes, "id", "parent", "name")
    got = {r.element_webid: (r.depth, r.path, r.root_webid, r.parent_webid) for r in flat.collect()}
    assert got == {"r": (0, "\\Site ", "r", ""), "a": (1, "\\Site \\area", "r", "r"),
                   "b": (2, "\\Site \\area\\Line", "r", "a"), "r2": (0, "\\Other", "r2", "")}
    reasons = {(r.id, r.reason) for r in left_out.collect()}
    assert reasons == {(None, "no id"), ("c", "unknown parent"),
                       ("x", "cycle or unreachable ancestor"), ("y", "cycle or unreachable ancestor")}
