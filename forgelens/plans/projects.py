"""Who carries each project, and where its repositories, files and commits belong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators import first_per_key
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.plans.ledger import contribution_ledger
from forgelens.sources import Sources


def _not_a_bot() -> Column:
    return F.coalesce(F.col("bot") != 1, F.lit(True))


def contribution_concentration(src: Sources) -> DataFrame:
    """The smallest groups of authors and of organisations that made half of each project's commits.

    Members are first counted by how many commits they made, so the running sums cover a few
    such numbers per project and not its people. Bots are left out, and organisation 0
    (Unknown) forms no group.
    """
    docs = C.commit_document_columns(src, ["project_id", "project_name", "author_uuid", "org_id", "bot"]).filter(_not_a_bot())
    member = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("member"))
    members = docs.select("project_id", "project_name", F.explode(F.array(member("author", "author_uuid"), member("org", "org_id"))).alias("m"))
    members = members.filter("m.kind = 'author' OR m.member != '0'")
    made = members.groupBy("project_id", "m.kind", "m.member").agg(F.count(F.lit(1)).alias("made"), F.min("project_name").alias("project_name"))
    alike = made.groupBy("project_id", "kind", "made").agg(F.count(F.lit(1)).alias("many"), F.min("project_name").alias("project_name"))
    group = Window.partitionBy("project_id", "kind")
    falling = group.orderBy(F.desc("made")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(falling), F.lit(0))
    sums = alike.withColumns({
        "total": F.sum(F.col("made") * F.col("many")).over(group), "done": before(F.col("made") * F.col("many")), "members": before("many"),
    })
    # Members with equally many commits are interchangeable: take as many as the half still needs.
    missing = F.ceil((F.col("total") - 2 * F.col("done")) / (2 * F.col("made")))
    half = F.when((missing > 0) & (missing <= F.col("many")), F.col("members") + missing)
    of = lambda kind, c: F.when(F.col("kind") == kind, c)
    return sums.withColumn("half", half).groupBy("project_id").agg(
        F.min("project_name").alias("project_name"),
        F.max(of("author", F.col("total"))).alias("commits"), F.sum(of("author", F.col("many"))).alias("authors"), F.max(of("author", F.col("half"))).alias("half_authors"),
        F.coalesce(F.sum(of("org", F.col("many"))), F.lit(0)).alias("organizations"), F.max(of("org", F.col("half"))).alias("half_organizations"),
    )


def change_id(message: str = "message") -> Column:
    """The last ``Change-Id:`` line of a commit message, as ``I`` and lower-case digits; NULL without one."""
    space = r"[\s&&[^\n]]*"
    lines = F.regexp_extract_all(message, F.lit(rf"(?dim)^{space}change-id:{space}(i[0-9a-f]{{40}}){space}$"), F.lit(1))
    last = F.try_element_at(lines, F.lit(-1))
    return F.concat(F.lit("I"), F.lower(F.substring(last, 2, 40)))


def commit_review_links(src: Sources) -> DataFrame:
    """The review that each reported commit came through, found by the change id in its message.

    Of several reviews with the id, one for the commit's branch comes first, then a merged
    one, then the lowest id. ``link`` tells commits without a change id from those whose
    review is not known.
    """
    docs = C.commit_document_columns(src, ["id", "hash", "branch_name"])
    named = docs.join(src.scmlog().select("id", change_id().alias("change_id")), "id")
    reviews = R.review_document_columns(src, ["id", "review", "status", "branch", "githash"]).select(
        F.col("id").alias("review_id"), "review", "status", "branch", F.upper("githash").alias("_hash")
    )
    paired = named.join(reviews, F.upper("change_id") == F.col("_hash"), "left")
    order = [F.coalesce(F.col("branch") == F.col("branch_name"), F.lit(False)).desc(), F.coalesce(F.col("status") == "MERGED", F.lit(False)).desc(), F.asc("review_id")]
    link = F.when(F.col("review_id").isNotNull(), "reviewed").when(F.col("change_id").isNotNull(), "unknown_change").otherwise("no_change_id")
    return first_per_key(paired, ["id"], order).select("id", "hash", "change_id", "review_id", "review", "status", link.alias("link"))


def orphaned_files_by_project(src: Sources, around_days: int = 365) -> DataFrame:
    """Files per project, those none of whose authors is still around, and those with a single one left.

    Someone is around with any contribution in the ``around_days`` before the retrieval time.
    A file belongs to the project of its latest action on master; deleted files are left out.
    """
    retrieved = R.retrieval_time(src).first()[0]
    if retrieved is None:
        return src.spark.createDataFrame([], "project_id long, project_name string, files long, orphaned long, one_person long")
    end = F.lit(retrieved).cast("timestamp_ntz")
    docs = C.commit_document_columns(src, ["id", "commit_date", "author_uuid", "bot", "project_id", "project_name"])
    master = src.branches().filter(F.col("name") == "master").select(F.col("id").alias("branch_id"))
    actions = src.actions().join(master, "branch_id", "left_semi").select(F.col("id").alias("action"), "file_id", "type", F.col("commit_id").alias("id"))
    touched = actions.join(docs, "id")
    latest = touched.groupBy("file_id").agg(
        F.max(F.struct("commit_date", "action", "type", "project_id", "project_name")).alias("latest")
    ).filter("latest.type != 'D'")
    active = contribution_ledger(src).filter(F.col("done_at").between(end - F.expr(f"INTERVAL {around_days} DAYS"), end)).select(F.col("uuid").alias("author_uuid")).distinct()
    authors = touched.filter(_not_a_bot()).select("file_id", "author_uuid").distinct()
    left = authors.join(active, "author_uuid", "left_semi").groupBy("file_id").agg(F.count(F.lit(1)).alias("around"))
    return latest.join(left, "file_id", "left").groupBy(F.col("latest.project_id").alias("project_id")).agg(
        F.min("latest.project_name").alias("project_name"), F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("around").isNull()).alias("orphaned"), F.count_if(F.coalesce(F.col("around") == 1, F.lit(False))).alias("one_person"),
    )


def project_suggestions(src: Sources) -> DataFrame:
    """For each repository under no project, the project whose contributors are most like its own.

    Similarity is the number of people in both over those in at least one of the two.
    """
    docs = C.commit_document_columns(src, ["repo_id", "project_id", "author_uuid", "bot"]).filter(_not_a_bot())
    repositories = C.repository_projects(src)
    open_ones = repositories.filter("project_id = 0").select("repo_id", "repo_name")
    authors = docs.select("repo_id", "author_uuid").distinct().join(open_ones, "repo_id", "left_semi")
    known = docs.filter("project_id != 0").select("project_id", "author_uuid").distinct()
    sizes = known.groupBy("project_id").agg(F.count(F.lit(1)).alias("others"))
    own = authors.groupBy("repo_id").agg(F.count(F.lit(1)).alias("people"))
    shared = authors.join(known, "author_uuid").groupBy("repo_id", "project_id").agg(F.count(F.lit(1)).alias("shared"))
    rated = shared.join(own, "repo_id").join(sizes, "project_id").withColumn(
        "similarity", F.col("shared") / (F.col("people") + F.col("others") - F.col("shared"))
    )
    best = first_per_key(rated.drop("people", "others"), ["repo_id"], [F.desc("similarity"), F.asc("project_id")])
    names = repositories.groupBy("project_id").agg(F.min("project_name").alias("project_name"))
    return open_ones.join(own, "repo_id", "left").join(best.join(names, "project_id"), "repo_id", "left").select(
        "repo_id", "repo_name", F.coalesce("people", F.lit(0)).alias("people"), "project_id", "project_name", "shared", "similarity"
    )
