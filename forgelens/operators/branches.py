"""The branch each commit is reported under.

A commit reaches branches through its file actions, often thousands of them. The
actions are reduced to one row per commit *before* any join with the commits, so
the fan-out never reaches the identity and affiliation joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.sources import Sources

MASTER = "master"


def commit_branch(src: Sources) -> DataFrame:
    """One row per commit id with at least one action on an existing branch.

    ``branch_name`` is ``master`` if any action is on a branch named exactly
    ``master``, else the smallest name in binary order; ``branch_id`` is the lowest
    reached id with that name; ``branches`` counts the distinct branch ids reached.
    Actions pointing at missing branch rows are ignored.
    """
    actions = src.actions().select("commit_id", "branch_id")
    branches = src.branches().select(F.col("id").alias("branch_id"), F.col("name"))
    reached = actions.join(branches, "branch_id", "inner")
    # Partial aggregation per (commit, name) first: a commit with many file
    # actions on one branch collapses map-side.
    per_name = reached.groupBy("commit_id", "name").agg(
        F.min("branch_id").alias("branch_id"),
        F.count_distinct("branch_id").alias("ids"),
    )
    choice = F.struct(
        (F.col("name") != F.lit(MASTER)).alias("not_master"),
        F.col("name").alias("name"),
        F.col("branch_id").alias("branch_id"),
    )
    picked = per_name.groupBy("commit_id").agg(
        F.min(choice).alias("pick"), F.sum("ids").alias("branches")
    )
    return picked.select(
        F.col("commit_id").alias("id"),
        F.col("pick.branch_id").alias("branch_id"),
        F.col("pick.name").alias("branch_name"),
        F.col("branches").cast("long").alias("branches"),
    )


def commit_branch_name(src: Sources) -> DataFrame:
    """``(id, branch_name)``: the reported branch of every commit with an existing branch row.

    The same choice as :func:`commit_branch` in a single aggregation, for plans
    that need only the name.
    """
    actions = src.actions().select("commit_id", "branch_id")
    branches = src.branches().select(F.col("id").alias("branch_id"), F.col("name"))
    choice = F.struct((F.col("name") != F.lit(MASTER)).alias("not_master"), F.col("name").alias("name"))
    picked = actions.join(branches, "branch_id", "inner").groupBy("commit_id").agg(
        F.min(choice).alias("pick")
    )
    return picked.select(F.col("commit_id").alias("id"), F.col("pick.name").alias("branch_name"))


def commits_on_master(src: Sources) -> DataFrame:
    """Commit ids with at least one action on a branch named exactly ``master``."""
    master = src.branches().filter(F.col("name") == F.lit(MASTER)).select(
        F.col("id").alias("branch_id")
    )
    return (
        src.actions()
        .select("commit_id", "branch_id")
        .join(master, "branch_id", "left_semi")
        .select(F.col("commit_id").alias("id"))
        .distinct()
    )


def commits_on_any_branch(src: Sources) -> DataFrame:
    """Commit ids with at least one action on an existing branch row."""
    known = src.branches().select(F.col("id").alias("branch_id"))
    return (
        src.actions()
        .select("commit_id", "branch_id")
        .join(known, "branch_id", "left_semi")
        .select(F.col("commit_id").alias("id"))
        .distinct()
    )
