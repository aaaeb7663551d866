"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duewatch.functions.expressions import aliased_columns
from duewatch.operators.joins import lookup_join
from duewatch.sources.files import materialize_narrow


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected edge list ``(node, other)``.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. The
    first iteration ranks by id, which immediately collapses stars centred on their minimum node.
    Later iterations each rank by a freshly seeded hash, so even a path graph shrinks by a constant
    factor on average. Fully contracted components drop out, labelled by one of their nodes.
    Neighbours are aggregated, never collected.
    """
    mappings: list[DataFrame] = []
    edges = materialize_narrow(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = materialize_narrow(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS leader", "leader AS final_leader")
        labels = lookup_join(mapping, final_labels, ["leader"]).selectExpr(
            "node", "coalesce(final_leader, leader) AS leader"
        )
    return labels.withColumnRenamed("leader", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> str:
        # xxhash64 permutes 64-bit integers, so candidates never tie and the choice is deterministic.
        return f"xxhash64({seed}, {node})" if seed else node

    min_endpoint = f"if({rank('node')} < {rank('other')}, node, other)"
    return (
        edges.selectExpr(
            f"{min_endpoint} AS candidate", "explode(array(node, other)) AS node"
        )
        .groupBy("node")
        .agg(*aliased_columns(leader=f"min_by(candidate, {rank('candidate')})"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    other_representatives = representatives.selectExpr(
        "node AS other", "leader AS other_leader"
    )
    return (
        lookup_join(
            lookup_join(edges, representatives, ["node"]),
            other_representatives,
            ["other"],
        )
        .filter("leader <> other_leader")
        .selectExpr(
            "least(leader, other_leader) AS node",
            "greatest(leader, other_leader) AS other",
        )
        .distinct()
    )
