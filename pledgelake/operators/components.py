"""Connected components and chain resolution in O(log(length)) iterations."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize_with_metrics

_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on an edge (`a`, `b`) with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into whichever
    of itself and its neighbours has the smallest hash, and the edges between the merged nodes form
    the next, smaller graph. A high-degree node needs only a grouped minimum, never its adjacency
    list. On alternate iterations nodes exclude themselves, so all leaves of a hub merge at once.
    """
    mappings = []
    for seed in itertools.count():
        edges, metrics = materialize_with_metrics(
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            edges="count(*)",
        )
        min_hash_node = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
        candidates = (
            f"a, {min_hash_node}, b, {min_hash_node}" if seed % 2 == 0 else "a, b, b, a"
        )
        mapping = (
            edges.selectExpr(f"stack(2, {candidates}) AS (node, component)")
            .groupBy("node")
            .agg(expr(f"min(struct(xxhash64({seed}, component), component)) AS best"))
            .selectExpr("node", "best.component")
        )
        if not metrics["edges"]:
            break
        mappings.append(mapping)
        for endpoint, other in ("ab", "ba"):
            edges = lookup(edges.withColumnRenamed(endpoint, "node"), mapping, "node")
            edges = edges.selectExpr(f"component AS {endpoint}", other)

    components = mapping
    for mapping in reversed(mappings):
        roots = components.selectExpr("node AS component", "component AS root")
        components = lookup(mapping, roots, "component", "left").selectExpr(
            "node", "coalesce(root, component) AS component"
        )
    return components


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each link's `next` to the end of its chain, using pointer jumping.

    Links have a unique `link`, a `next` that is null at the end, and a `value`. Chains may merge
    but must be acyclic. In the result, `value` is that of the chain's last link and `hops` counts
    the links from this one to the last, inclusive. Other columns pass through.
    """
    passthrough_cols = [
        column for column in links.columns if column not in ("next", "value")
    ]
    links = links.selectExpr("*", "1L AS hops")
    while True:
        links, metrics = materialize_with_metrics(links, unfinished="count(next)")
        if not metrics["unfinished"]:
            return links.drop("next")
        successors = links.selectExpr(
            "link AS next", "struct(next, value, hops) AS ahead"
        )
        for _ in range(_JUMPS_PER_PASS):
            links = lookup(links, successors, "next", "left").selectExpr(
                *passthrough_cols,
                "ahead.next",
                "if(ahead IS NULL, value, ahead.value) AS value",
                "hops + coalesce(ahead.hops, 0) AS hops",
            )
