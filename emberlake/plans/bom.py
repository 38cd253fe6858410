"""Bill-of-materials jobs: every descendant of every SKU, and per-SKU roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import hierarchy
from emberlake.sources.tables import read_table

ROOT_PREFIX = "SKU-"
MAX_DEPTH = 10


def edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges with repeated rows counted once."""
    return read_table(spark, root, "component_edges").dropDuplicates()


def explosion(e: DataFrame) -> DataFrame:
    return hierarchy.explode_paths(e, F.col("__p").startswith(ROOT_PREFIX), max_depth=MAX_DEPTH)


def bom_explosion(spark: SparkSession, root: str) -> DataFrame:
    return explosion(edges(spark, root)).select(
        "root_id", "child_parent_id", "child_id", "level", "quantity", "substitutes", "sort_order"
    )


BOM_EXPLOSION_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM component_edges),
p(root_id, child_parent_id, child_id, level, quantity, substitutes, sort_order, path) AS (
  SELECT source_id, source_id, related_id, 0, quantity, substitutes, sort_order, [source_id, related_id]
  FROM e WHERE starts_with(source_id, 'SKU-') AND related_id <> source_id
  UNION ALL
  SELECT p.root_id, e.source_id, e.related_id, p.level + 1, e.quantity, e.substitutes, e.sort_order,
         list_append(p.path, e.related_id)
  FROM p JOIN e ON e.source_id = p.child_id
  WHERE p.level < 9 AND NOT list_contains(p.path, e.related_id))
SELECT root_id, child_parent_id, child_id, CAST(level AS INTEGER) AS level, quantity, substitutes, sort_order FROM p
"""


def bom_rollup(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root)
    return hierarchy.rollup(explosion(e), e).select(
        "root_id", "total_quantity", "total_substitutes", "depth", "rows", "max_child_quantity"
    )


BOM_ROLLUP_SQL = f"""
WITH x AS ({BOM_EXPLOSION_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)}),
c AS (SELECT related_id, max(quantity) AS mq FROM (SELECT DISTINCT * FROM component_edges) GROUP BY related_id)
SELECT root_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(substitutes) AS BIGINT) AS total_substitutes,
       CAST(max(level) + 1 AS INTEGER) AS depth, CAST(count(*) AS BIGINT) AS rows,
       CAST(max(c.mq) AS INTEGER) AS max_child_quantity
FROM x LEFT JOIN c ON x.root_id = c.related_id GROUP BY root_id
"""
