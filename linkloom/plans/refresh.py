"""Bring a stored network in line with a new full delivery of its sources.

An upsert only adds and changes; a refresh also removes what the delivery no longer
holds, and a null replaces the value it stands for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.network import Network
from linkloom.plans.load import LoadPlan


def refresh_network(network: Network, plan: LoadPlan) -> DataFrame:
    """Make each label whose source table ``plan`` has equal to that source; return what changed.

    One row for each vertex or edge that differs between the old and the new state:
    ``label, id, src, dst, change``, where ``change`` is ``added``, ``removed`` or
    ``changed``.  Each label is swapped as a whole, so its readers see one state or
    the other.  Refreshing again with the same delivery changes nothing.
    """
    changes = []
    for kind, labels in plan.labels():
        for label in labels:
            source = plan.spec.vertex_source(label) if kind == "vertices" else plan.spec.edge_source(label)
            if source.table not in plan.tables:
                continue
            read = network.vertices if kind == "vertices" else network.edges
            before = read(label)
            network.replace(kind, label, plan.merged(kind, label))
            changes.append(_changes(before, read(label), ["id"] if kind == "vertices" else ["src", "dst"], label))
    return reduce(DataFrame.unionByName, changes)


def _changes(before: DataFrame, after: DataFrame, keys: list[str], label: str) -> DataFrame:
    # A 64-bit hash of a row's values stands for them, so the values themselves are not moved. Nulls leave a hash
    # as it is, so where they stand is hashed as well.
    rest = [F.col(c) for c in before.columns if c not in keys]  # the label at least
    state = F.xxhash64(*rest, *[c.isNull() for c in rest])
    old, new = before.select(*keys, state.alias("old")), after.select(*keys, state.alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    found = old.join(new, keys, "full_outer").withColumn("change", change).filter(F.col("change").isNotNull())
    ends = [(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("id", "src", "dst")]
    return found.select(F.lit(label).alias("label"), *ends, "change")
