"""Saved organisation inventory pages: one JSON document per landed line, as an
API returns them (organisations, their repositories and each repository's
languages, with page cursors and an errors list when a request failed).

Parsing is one ``from_json`` against a fixed schema, and every shape below is
built with array expressions (``transform``, ``posexplode``), so a page is
flattened inside whole-stage code generation without Python. Only the
per-organisation steps shuffle, and they shuffle on the organisation name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_INFO = "struct<endCursor:string,hasNextPage:boolean>"
PAGE_SCHEMA = (
    "struct<errors:array<struct<type:string,message:string>>,"
    "data:struct<organizations:struct<"
    "edges:array<struct<node:struct<name:string,repositories:struct<"
    "edges:array<struct<node:struct<name:string,languages:struct<"
    "edges:array<struct<size:bigint,node:struct<name:string>>>>>>>,"
    f"pageInfo:{PAGE_INFO}>>>>,"
    f"pageInfo:{PAGE_INFO}>>>"
)


def parse_pages(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no) with the parsed page in ``page``.

    Repeated landings of the same line count once; where two copies differ the
    smallest text is kept so the result does not depend on arrival order.
    """
    once = lines.groupBy("file_path", "line_no").agg(F.min("line").alias("line"))
    return once.select("file_path", "line_no", F.from_json("line", PAGE_SCHEMA).alias("page"))


def has_errors(pages: DataFrame):
    return F.col("page.errors").isNotNull()


def org_nodes(pages: DataFrame) -> DataFrame:
    """Organisation nodes of pages without errors, with their position on the page."""
    good = pages.filter(~has_errors(pages))
    return good.select(
        "file_path",
        "line_no",
        F.posexplode(F.col("page.data.organizations.edges")).alias("org_pos", "edge"),
    ).select(
        "file_path",
        "line_no",
        "org_pos",
        F.col("edge.node.name").alias("org"),
        F.col("edge.node.repositories").alias("repositories"),
    )


def _repo_count() -> F.Column:
    return F.coalesce(F.array_size(F.col("repositories.edges")), F.lit(0)).cast("long")


def flatten(orgs: DataFrame) -> DataFrame:
    """One row per organisation, repository and language.

    A repository without languages keeps one row with a null language, and an
    organisation with no repository on any of its pages keeps one row with a
    null repository. The second case needs all pages of the organisation, so it
    is an aggregate on the organisation name (partial per task, then one small
    shuffle of one row per organisation).
    """
    repos = orgs.select("org", F.explode(F.col("repositories.edges")).alias("r")).select(
        "org",
        F.col("r.node.name").alias("repo"),
        F.explode_outer(F.col("r.node.languages.edges")).alias("l"),
    )
    rows = repos.select(
        "org", "repo", F.col("l.node.name").alias("language"), F.col("l.size").cast("long").alias("size")
    )
    bare = (
        orgs.groupBy("org")
        .agg(F.sum(_repo_count()).alias("repos"))
        .filter(F.col("repos") == 0)
        .select(
            "org",
            F.lit(None).cast("string").alias("repo"),
            F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("long").alias("size"),
        )
    )
    return rows.unionByName(bare)


def nest(orgs: DataFrame) -> DataFrame:
    """Per organisation, its repositories with their language names, in source order.

    Each page contributes one ordered list per organisation node; the lists are
    gathered by organisation, ordered by (file_path, line_no, position on the
    page) and concatenated. The gathered data is the result row itself.
    """
    repo_list = F.transform(
        F.coalesce(F.col("repositories.edges"), F.array()),
        lambda e: F.struct(
            e["node"]["name"].alias("name"),
            F.transform(
                F.coalesce(e["node"]["languages"]["edges"], F.array()), lambda l: l["node"]["name"]
            ).alias("languages"),
        ),
    )
    parts = orgs.select("org", F.struct("file_path", "line_no", "org_pos", repo_list.alias("repos")).alias("part"))
    gathered = parts.groupBy("org").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return gathered.select("org", F.flatten(F.transform("parts", lambda p: p["repos"])).alias("repos"))


def repo_counts(orgs: DataFrame) -> DataFrame:
    """Repository nodes per organisation over all its pages, zero when there are none."""
    return orgs.groupBy("org").agg(F.sum(_repo_count()).alias("repos"))


def audit(pages: DataFrame) -> DataFrame:
    """Error pages, organisation lists with a next page, and repository lists with a next page."""
    null = F.lit(None).cast("string")
    errors = pages.filter(has_errors(pages)).select(
        "file_path",
        F.lit("errors").alias("kind"),
        null.alias("org"),
        null.alias("cursor"),
        F.get(F.col("page.errors"), 0)["message"].alias("detail"),
    )
    org_info = F.col("page.data.organizations.pageInfo")
    orgs_next = pages.filter(org_info["hasNextPage"]).select(
        "file_path",
        F.lit("orgs_next").alias("kind"),
        null.alias("org"),
        org_info["endCursor"].alias("cursor"),
        null.alias("detail"),
    )
    nodes = pages.select(
        "file_path", F.explode(F.col("page.data.organizations.edges")).alias("edge")
    ).select("file_path", F.col("edge.node.name").alias("org"), F.col("edge.node.repositories.pageInfo").alias("info"))
    repos_next = nodes.filter(F.col("info.hasNextPage")).select(
        "file_path",
        F.lit("repos_next").alias("kind"),
        "org",
        F.col("info.endCursor").alias("cursor"),
        null.alias("detail"),
    )
    return errors.unionByName(orgs_next).unionByName(repos_next)
