"""Integrity checks and data-quality reports over the source tables.

Each report returns the offending keys with enough context to act on them, as a
DataFrame; nothing is printed or collected. The two source checks of
:func:`scm_checks` give a verdict row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators import (
    bridge,
    commits_on_any_branch,
    in_period,
    overlapping_pairs,
    registered_bridge,
)
from forgelens.plans.commits import repository_projects
from forgelens.sources import Sources


def _revs_with_mapping(src: Sources) -> DataFrame:
    """Per hash: number of scmlog rows and whether any row's author has an scm bridge row."""
    mapped = bridge(src, "scm").select(F.col("people_id").alias("author_id")).distinct()
    mapped = mapped.withColumn("_mapped", F.lit(True))
    log = src.scmlog().select("rev", "author_id")
    return log.join(mapped, "author_id", "left").groupBy("rev").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.coalesce(F.col("_mapped"), F.lit(False))).alias("mapped"),
    )


def check_unmapped_commits(src: Sources) -> DataFrame:
    """Hashes that the identity bridge loses entirely, with their number of copies."""
    per_rev = _revs_with_mapping(src)
    return per_rev.filter(~F.col("mapped")).select(F.col("rev").alias("hash"), F.col("copies").cast("long"))


def check_repeated_repositories(src: Sources) -> DataFrame:
    """Repository names mapped more than once for the ``scm`` source.

    Exact repeated rows count each time; ``project_id`` is the lowest non-NULL one.
    """
    maps = src.project_repositories().filter(
        (F.col("data_source") == F.lit("scm")) & F.col("repository_name").isNotNull()
    )
    counted = maps.groupBy("repository_name").agg(
        F.count(F.lit(1)).alias("number"), F.min("project_id").alias("project_id")
    )
    return counted.filter(F.col("number") > 1).select(
        "repository_name", F.col("number").cast("long"), "project_id"
    )


def scm_checks(src: Sources) -> DataFrame:
    """Both source checks with a verdict each: offenders, and for the bridge check
    the distinct hashes before and after the bridge."""
    spark = src.spark
    repeated = check_repeated_repositories(src).agg(F.count(F.lit(1)).alias("n")).scalar()
    per_rev = _revs_with_mapping(src)
    bridge_stats = per_rev.agg(
        F.count(F.lit(1)).alias("before"),
        F.count(F.when(F.col("mapped"), 1)).alias("after"),
    )
    first = spark.range(1).select(
        F.lit("repeated_repositories").alias("check"),
        repeated.cast("long").alias("offenders"),
        F.lit(None).cast("long").alias("before"),
        F.lit(None).cast("long").alias("after"),
    )
    second = bridge_stats.select(
        F.lit("unmapped_commits").alias("check"),
        (F.col("before") - F.col("after")).cast("long").alias("offenders"),
        F.col("before").cast("long"),
        F.col("after").cast("long"),
    )
    both = first.unionByName(second)
    return both.withColumn("passed", F.col("offenders") == 0)


def unmapped_people(src: Sources) -> DataFrame:
    """Source-local person ids in use without a bridge row of their source, with the
    number of rows that lose their person."""
    scm = (
        src.scmlog().select(F.col("author_id").alias("people_id"))
        .filter(F.col("people_id").isNotNull())
        .join(bridge(src, "scm").select("people_id"), "people_id", "left_anti")
        .groupBy("people_id").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("scm"))
    )
    used = src.issues().select(F.col("submitted_by").alias("people_id")).unionAll(
        src.changes().select(F.col("changed_by").alias("people_id"))
    )
    scr = (
        used.filter(F.col("people_id").isNotNull())
        .join(bridge(src, "scr").select("people_id"), "people_id", "left_anti")
        .groupBy("people_id").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit("scr"))
    )
    return scm.unionByName(scr).select("source", "people_id", F.col("rows").cast("long"))


def unregistered_identities(src: Sources) -> DataFrame:
    """uuids the bridge points to that are not registered, with their person ids per source."""
    people = src.people().join(src.identities().select("uuid"), "uuid", "left_anti")
    return people.groupBy("uuid").agg(
        F.count_distinct(F.when(F.col("source") == "scm", F.col("people_id"))).alias("scm_ids"),
        F.count_distinct(F.when(F.col("source") == "scr", F.col("people_id"))).alias("scr_ids"),
    ).select("uuid", F.col("scm_ids").cast("long"), F.col("scr_ids").cast("long"))


def dangling_organizations(src: Sources) -> DataFrame:
    """Organisation ids used by enrollments without an organisation row."""
    orgs = src.organizations().select(F.col("id").alias("organization_id"))
    dangling = src.enrollments().join(orgs, "organization_id", "left_anti")
    return dangling.groupBy("organization_id").agg(
        F.count(F.lit(1)).cast("long").alias("enrollments"),
        F.count_distinct("uuid").cast("long").alias("people"),
    )


def unclassified_repositories(src: Sources) -> DataFrame:
    """Repositories that end up under project 0, with the reason."""
    zero = repository_projects(src).filter(F.col("project_id") == 0).select("repo_id")
    repos = src.repositories().select(F.col("id").alias("repo_id"), "uri", "type")
    names = src.project_repositories().select(F.col("repository_name").alias("uri")).distinct()
    names = names.withColumn("_mapped", F.lit(True))
    joined = repos.join(zero, "repo_id", "left_semi").join(names, "uri", "left")
    reason = (
        F.when(~F.coalesce(F.col("type") == F.lit("git"), F.lit(False)), F.lit("not_git"))
        .when(F.col("_mapped").isNull(), F.lit("no_mapping"))
        .otherwise(F.lit("unknown_project"))
    )
    return joined.select("repo_id", "uri", reason.alias("reason"))


def commits_lost_to_affiliation(src: Sources) -> DataFrame:
    """Commit rows that reach a branch and a registered author but vanish because
    every enrollment of the author's uuids misses the commit date."""
    log = src.scmlog().select("id", "rev", "author_id", "date").join(
        commits_on_any_branch(src), "id", "left_semi"
    )
    people = registered_bridge(src, "scm").select(
        F.col("people_id").alias("author_id"), "uuid"
    ).distinct()
    at_risk = log.join(people, "author_id", "inner").select("id", "rev", "date", "uuid")
    periods = src.enrollments().select("uuid", "start", "end")
    sizes = periods.groupBy("uuid").agg(F.count(F.lit(1)).alias("_n"))
    covered = at_risk.join(periods, "uuid", "inner").filter(in_period("date")).select("id").distinct()
    per_commit = at_risk.join(sizes, "uuid", "left").groupBy("id", "rev").agg(
        F.min(F.col("_n").isNotNull()).alias("_all_enrolled"),
        F.sum("_n").alias("enrollments"),
    )
    lost = per_commit.filter(F.col("_all_enrolled")).join(covered, "id", "left_anti")
    return lost.select("id", F.col("rev").alias("hash"), F.col("enrollments").cast("long"))


def repeated_review_numbers(src: Sources) -> DataFrame:
    """Review numbers held by more than one imported review, with the lowest id."""
    g = src.issues().groupBy("issue").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("lowest_id")
    )
    return g.filter(F.col("rows") > 1).select(
        F.col("issue").alias("review"), F.col("rows").cast("long"), "lowest_id"
    )


def repeated_commit_hashes(src: Sources) -> DataFrame:
    """Hashes imported more than once, with the number of repositories and the lowest id."""
    g = src.scmlog().groupBy("rev").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("repository_id").alias("repositories"),
        F.min("id").alias("lowest_id"),
    )
    return g.filter(F.col("copies") > 1).select(
        F.col("rev").alias("hash"), F.col("copies").cast("long"),
        F.col("repositories").cast("long"), "lowest_id",
    )


def bridge_conflicts(src: Sources) -> DataFrame:
    """Source-local ids bridged to more than one distinct uuid."""
    g = src.people().filter(F.col("source").isNotNull()).groupBy("source", "people_id").agg(
        F.count_distinct("uuid").alias("uuids")
    )
    return g.filter(F.col("uuids") > 1).select("source", "people_id", F.col("uuids").cast("long"))


def orphan_review_changes(src: Sources) -> DataFrame:
    """Review changes whose review is missing, per issue id."""
    issues = src.issues().select(F.col("id").alias("issue_id"))
    orphans = src.changes().join(issues, "issue_id", "left_anti")
    return orphans.groupBy("issue_id").agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.min("changed_on").alias("first_change"),
        F.max("changed_on").alias("last_change"),
    )


def overlapping_enrollments(src: Sources) -> DataFrame:
    """Pairs of employment periods of one person that overlap (touching ones do not)."""
    periods = src.enrollments().select("id", "uuid", "organization_id", "start", "end")
    pairs = overlapping_pairs(periods, "uuid", "id", "start", "end")
    return pairs.select(
        "uuid", "first_id", "second_id",
        (F.col("first_organization_id") == F.col("second_organization_id")).alias("same_organization"),
    )
