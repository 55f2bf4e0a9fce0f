"""Connected components of the client-name graph.

Nodes are client addresses and query names; each accepted line is an edge
between its client and its name.  Components are found by min-label
propagation on the bipartite edge list: every name takes the smallest label
of its clients, then every client the smallest label of its names.  After
each such step every client also takes the label of its label (pointer
jumping), which shortens label chains geometrically, so long paths
converge in a logarithmic number of rounds rather than one round per hop.
Pairs of clients are never materialised, so a name queried by millions of
clients costs one aggregate row, not millions squared.  Each round's labels
are checkpointed to cut lineage and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _spread(edges: DataFrame, client_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    name_labels = edges.join(client_labels, "client_ip").groupBy("query_name").agg(
        F.min("label").alias("label")
    )
    new_client_labels = edges.join(name_labels, "query_name").groupBy("client_ip").agg(
        F.min("label").alias("label")
    )
    return name_labels, new_client_labels


def _jump(labels: DataFrame) -> DataFrame:
    """Each client takes the smaller of its label and its label's label.

    Labels are clients of the same component, so this never crosses
    components.  A label shared by many clients is one row on the lookup
    side of the join.
    """
    target = labels.select(F.col("client_ip").alias("label"), F.col("label").alias("_next"))
    return labels.join(target, "label", "left").select(
        "client_ip", F.least(F.col("label"), F.coalesce(F.col("_next"), F.col("label"))).alias("label")
    )


def components(edges: DataFrame, max_rounds: int = 1000, steps_per_check: int = 1) -> DataFrame:
    """Per client: the smallest client address of its component and the
    number of distinct clients and names in that component.

    Each step spreads labels over the edges and jumps them, and its labels
    are checkpointed.  Convergence is checked every ``steps_per_check``
    steps by comparing with the labels of the last check: labels only ever
    decrease, so no decrease over a stretch of steps means none will follow.
    Needs ``spark.checkpoint.dir`` to be set on the session.
    """
    edges = edges.select("client_ip", "query_name").distinct().checkpoint()
    labels = edges.select("client_ip", F.col("client_ip").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        checked = labels
        for _ in range(steps_per_check):
            _, new = _spread(edges, labels)
            labels = _jump(new).checkpoint()
        changed = (
            labels.alias("n").join(checked.alias("o"), "client_ip")
            .where(F.col("n.label") < F.col("o.label")).limit(1).count()
        )
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    name_labels, _ = _spread(edges, labels)
    sizes_c = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_clients"))
    sizes_n = name_labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_names"))
    return labels.join(sizes_c.join(sizes_n, "label"), "label").select(
        "client_ip", F.col("label").alias("component"), "n_clients", "n_names"
    )
