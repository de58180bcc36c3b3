"""Jobs over saved organisation inventory pages: a flat organisation /
repository / language table, the nested inventory per organisation,
repository counts with totals, and an audit of failed and unfinished pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import pages as pg
from tidewater.sources.tables import read_table

ORG_PAGES_PREFIX = "landing/org_pages/"


def org_pages(spark: SparkSession, base: str) -> DataFrame:
    """Parsed inventory pages, once per landed (file_path, line_no)."""
    lines = read_table(spark, base, "landed_lines", ["file_path", "line_no", "line"])
    return pg.parse_pages(lines.filter(F.col("file_path").startswith(ORG_PAGES_PREFIX)))


def flatten_org_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per organisation, repository and language, keeping empty organisations and repositories."""
    return pg.flatten(pg.org_nodes(org_pages(spark, base)))


def nest_org_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per organisation, its repositories in source order, each with its language names."""
    return pg.nest(pg.org_nodes(org_pages(spark, base)))


def org_inventory_counts(spark: SparkSession, base: str) -> DataFrame:
    """Repositories per organisation, with the number of organisations and repositories on every row.

    The two totals are one aggregate over the (small, per-organisation) counts,
    fetched as two numbers and attached as literals, so no row moves to a single
    partition.
    """
    counts = pg.repo_counts(pg.org_nodes(org_pages(spark, base))).cache()
    totals = counts.agg(F.count(F.lit(1)).alias("orgs"), F.sum("repos").alias("repos")).first()
    return counts.select(
        "org",
        F.col("repos").cast("long").alias("repos"),
        F.lit(totals["orgs"]).cast("long").alias("total_orgs"),
        F.lit(totals["repos"] or 0).cast("long").alias("total_repos"),
    )


def audit_org_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages that hold errors, and organisation or repository lists that continue on a next page."""
    return pg.audit(org_pages(spark, base))


_PAGES_SQL = """
WITH pages AS (
  SELECT file_path, line_no,
         json_transform(min(line), '{"errors": [{"type": "VARCHAR", "message": "VARCHAR"}],
           "data": {"organizations": {"edges": [{"node": {"name": "VARCHAR", "repositories": {
             "edges": [{"node": {"name": "VARCHAR", "languages": {"edges": [{"size": "BIGINT",
               "node": {"name": "VARCHAR"}}]}}}],
             "pageInfo": {"endCursor": "VARCHAR", "hasNextPage": "BOOLEAN"}}}}],
           "pageInfo": {"endCursor": "VARCHAR", "hasNextPage": "BOOLEAN"}}}}') AS p
  FROM landed_lines
  WHERE starts_with(file_path, 'landing/org_pages/')
  GROUP BY file_path, line_no
), orgs AS (
  SELECT file_path, line_no, o.pos AS org_pos, o.e.node.name AS org, o.e.node.repositories AS repositories
  FROM (
    SELECT file_path, line_no,
           unnest(list_transform(p.data.organizations.edges, lambda e, i: {'e': e, 'pos': i})) AS o
    FROM pages WHERE p.errors IS NULL
  )
)
"""

FLATTEN_ORG_PAGES_SQL = _PAGES_SQL + """
, repos AS (
  SELECT org, unnest(repositories.edges) AS r FROM orgs
)
SELECT org, r.node.name AS repo, l.node.name AS language, l.size AS size
FROM repos, unnest(r.node.languages.edges) AS t(l)
UNION ALL
SELECT org, r.node.name, NULL, NULL FROM repos WHERE coalesce(len(r.node.languages.edges), 0) = 0
UNION ALL
SELECT org, NULL, NULL, NULL FROM orgs GROUP BY org
HAVING sum(coalesce(len(repositories.edges), 0)) = 0
"""

NEST_ORG_INVENTORY_SQL = _PAGES_SQL + """
SELECT org, flatten(list(
         list_transform(coalesce(repositories.edges, []), lambda e: {'name': e.node.name,
           'languages': list_transform(coalesce(e.node.languages.edges, []), lambda l: l.node.name)})
         ORDER BY file_path, line_no, org_pos)) AS repos
FROM orgs GROUP BY org
"""

ORG_INVENTORY_COUNTS_SQL = _PAGES_SQL + """
SELECT org, repos, count(*) OVER () AS total_orgs, sum(repos) OVER () AS total_repos
FROM (SELECT org, CAST(sum(coalesce(len(repositories.edges), 0)) AS BIGINT) AS repos FROM orgs GROUP BY org)
"""

AUDIT_ORG_PAGES_SQL = _PAGES_SQL + """
SELECT file_path, 'errors' AS kind, NULL AS org, NULL AS cursor, p.errors[1].message AS detail
FROM pages WHERE p.errors IS NOT NULL
UNION ALL
SELECT file_path, 'orgs_next', NULL, p.data.organizations.pageInfo.endCursor, NULL
FROM pages WHERE p.data.organizations.pageInfo.hasNextPage
UNION ALL
SELECT file_path, 'repos_next', e.node.name, e.node.repositories.pageInfo.endCursor, NULL
FROM pages, unnest(p.data.organizations.edges) AS t(e)
WHERE e.node.repositories.pageInfo.hasNextPage
"""
