"""Parent-child hierarchies: path explosion with a cycle guard, and roll-ups.

The explosion advances one level per step: the frontier of open paths joins the edge
list on its last node. Each level is checkpointed into the shared work root, so the
plan stays one join deep whatever the depth, and a lost executor recomputes one level,
not the whole recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import cut_lineage


def explode_paths(
    edges: DataFrame,
    roots: Column,
    parent: str = "source_id",
    child: str = "related_id",
    attrs: tuple[str, ...] = ("quantity", "substitutes", "sort_order"),
    max_depth: int = 10,
) -> DataFrame:
    """One row per root and directed path: ``root_id, child_parent_id, child_id, level``
    plus the last edge's ``attrs``. Level 0 holds the root's children.

    A path stops before a node already on it (cycle guard) and after ``max_depth``
    edges. A node reached by two paths appears twice.
    """
    e = edges.select(F.col(parent).alias("__p"), F.col(child).alias("__c"), *[F.col(a).alias(f"__e_{a}") for a in attrs])
    frontier = e.where(roots).where(F.col("__c") != F.col("__p")).select(
        F.col("__p").alias("root_id"),
        F.col("__p").alias("child_parent_id"),
        F.col("__c").alias("child_id"),
        F.lit(0).alias("level"),
        *[F.col(f"__e_{a}").alias(a) for a in attrs],
        F.array(F.col("__p"), F.col("__c")).alias("__path"),
    )
    frontier = cut_lineage(frontier)
    levels = [frontier]
    for depth in range(1, max_depth):
        step = frontier.drop(*attrs).join(e, F.col("child_id") == F.col("__p")).where(
            ~F.array_contains(F.col("__path"), F.col("__c"))
        )
        nxt = step.select(
            "root_id",
            F.col("__p").alias("child_parent_id"),
            F.col("__c").alias("child_id"),
            F.lit(depth).alias("level"),
            *[F.col(f"__e_{a}").alias(a) for a in attrs],
            F.concat(F.col("__path"), F.array(F.col("__c"))).alias("__path"),
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.drop("__path").withColumn("level", F.col("level").cast("int"))


def rollup(exploded: DataFrame, edges: DataFrame, child: str = "related_id") -> DataFrame:
    """Per root: summed quantity and substitutes (not multiplied along paths), depth,
    row count, and the largest quantity on any edge that points at the root."""
    per_root = exploded.groupBy("root_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("substitutes").cast("bigint").alias("total_substitutes"),
        (F.max("level") + 1).cast("int").alias("depth"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    as_child = edges.groupBy(F.col(child).alias("root_id")).agg(F.max("quantity").cast("int").alias("max_child_quantity"))
    return per_root.join(as_child, "root_id", "left")
