"""People across accounts and employers: merging identities, and who worked where when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators import connected_components, first_per_key
from forgelens.plans.commits import UNKNOWN_ORG, commit_document_columns
from forgelens.sources import Sources


def _linked_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Links every uuid of a key with the key's smallest uuid, not with every other one."""
    least = rows.groupBy(*keys).agg(F.min("uuid").alias("least"))
    return rows.join(least, list(keys)).filter(F.col("uuid") != F.col("least")).select("uuid", "least")


def identity_merge_proposals(src: Sources) -> DataFrame:
    """``(uuid, person, members)``: identities that share an account or an email address.

    Two uuids belong together when the bridge gives both for one account of one source, or
    when their email addresses agree apart from letter case and surrounding white space.
    Links chain; ``person`` is the smallest uuid of the chain.
    """
    accounts = src.people().filter(F.col("source").isNotNull()).select("source", "people_id", "uuid").distinct()
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    emails = src.identities().select(email.alias("email"), "uuid").filter("email != ''").distinct()
    links = _linked_by(accounts, "source", "people_id").unionByName(_linked_by(emails, "email"))
    chained = connected_components(links).select(F.col("node").alias("uuid"), F.col("root").alias("person"))
    sizes = chained.groupBy("person").agg((F.count(F.lit(1)) + 1).alias("members"))
    everyone = chained.unionByName(sizes.select(F.col("person").alias("uuid"), "person"))
    return everyone.join(sizes, "person").select("uuid", "person", "members")


def merged_sources(src: Sources, proposals: DataFrame) -> Sources:
    """The sources with every proposed uuid replaced by its person.

    Bridge rows that become equal are kept once. A person's name and email come from the
    first of their uuids that has one, the bot flag is the greatest.
    """
    persons = proposals.select("uuid", "person")

    def renamed(df: DataFrame) -> DataFrame:
        joined = df.join(persons, "uuid", "left").withColumn("uuid", F.coalesce("person", "uuid"))
        return joined.select(*df.columns)

    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_own")))
    identities = src.identities().withColumn("_own", F.col("uuid"))
    merged = renamed(identities).groupBy("uuid").agg(first("name").alias("name"), first("email").alias("email"), F.max("is_bot").alias("is_bot"))
    return (
        src.with_table("people_uidentities", renamed(src.people()).distinct())
        .with_table("identities", merged)
        .with_table("enrollments", renamed(src.enrollments()))
    )


def merged_people(src: Sources, folder: str) -> DataFrame:
    """Writes the merged people tables to a new ``folder``; returns the merged identities.

    Besides the profile, each has its number of merged uuids and of accounts per source.
    """
    proposals = identity_merge_proposals(src)
    merged = merged_sources(src, proposals)
    for name in ("people_uidentities", "identities", "enrollments"):
        merged.table(name).write.parquet(f"{folder}/{name}.parquet")
    written = Sources.at(src.spark, folder)
    accounts = written.people().groupBy("uuid").agg(
        *[F.count_distinct(F.when(F.col("source") == s, F.col("people_id"))).alias(f"{s}_accounts") for s in ("scm", "scr")]
    )
    members = proposals.select(F.col("person").alias("uuid"), "members").distinct()
    joined = written.identities().join(members, "uuid", "left").join(accounts, "uuid", "left")
    return joined.fillna({"members": 1, "scm_accounts": 0, "scr_accounts": 0}).select(
        "uuid", "name", "email", "is_bot", "members", "scm_accounts", "scr_accounts"
    )


def _covering_nodes(low: str, high: str) -> Column:
    """The few aligned stretches (``level``, ``node``) of doubling length that make up ``low`` to ``high`` - 1."""
    def at(level):
        size = F.pow(F.lit(2.0), level).cast("long")
        left, right = F.ceil(F.col(low) / size), F.floor(F.col(high) / size)
        odd = lambda n: (left < right) & (n % 2 == 1)
        node = lambda n: F.struct(level.alias("level"), n.cast("long").alias("node"))
        return F.array(F.when(odd(left), node(left)), F.when(odd(right), node(right - 1)))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(40)), at)))


def employer_timeline(src: Sources) -> DataFrame:
    """``(uuid, valid_from, valid_to, org_id, org_name)``: one employer at a time per person.

    Where employment periods overlap, the latest start wins, then the lowest organisation
    id. A period without start always holds, one with a start but no end never does. NULL
    bounds are open. Neighbouring stretches of one employer are joined.

    The moments at which a person's periods start or end cut time into numbered segments.
    Every period is booked on the few aligned stretches of segments that it consists of, so
    finding a segment's best period never compares all periods of a person.
    """
    held = src.enrollments().filter(F.col("start").isNull() | (F.col("start") < F.col("end"))).select(
        "uuid", F.col("organization_id").alias("org_id"), "start", F.when(F.col("start").isNotNull(), F.col("end")).alias("end")
    ).distinct()
    by_time = Window.partitionBy("uuid").orderBy("at")
    moments = held.select("uuid", F.explode(F.array("start", "end")).alias("at")).filter("at IS NOT NULL").distinct()
    moments = moments.withColumns({"segment": F.row_number().over(by_time).cast("long"), "until": F.lead("at").over(by_time)})
    numbered = lambda c: moments.select("uuid", F.col("at").alias(c), F.col("segment").alias(f"{c}_segment"))
    last = moments.groupBy("uuid").agg(F.max("segment").alias("last"), F.min("at").alias("first"))
    periods = held.join(numbered("start"), ["uuid", "start"], "left").join(numbered("end"), ["uuid", "end"], "left").join(last, "uuid", "left")
    periods = periods.withColumns({
        "low": F.coalesce("start_segment", F.lit(0)),
        "high": F.when(F.col("start").isNull(), F.coalesce("last", F.lit(0)) + 1).otherwise(F.col("end_segment")),
    })
    booked = periods.select("uuid", F.inline(_covering_nodes("low", "high")), F.struct("start", (-F.col("org_id")).alias("rank")).alias("period"))
    best = booked.groupBy("uuid", "level", "node").agg(F.max("period").alias("period"))

    opening = held.select("uuid").distinct().join(last, "uuid", "left").select(
        "uuid", F.lit(0).cast("long").alias("segment"), F.lit(None).cast("timestamp_ntz").alias("at"), F.col("first").alias("until")
    )
    segments = opening.unionByName(moments.select("uuid", "segment", "at", "until")).join(last.select("uuid", "last"), "uuid", "left")
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.coalesce("last", F.lit(0)) + 2)).cast("int"))
    upward = segments.withColumn("level", F.explode(levels)).withColumn("node", F.expr("shiftright(segment, level)"))
    won = upward.join(best, ["uuid", "level", "node"]).groupBy("uuid", "segment", "at", "until").agg((-F.max("period")["rank"]).alias("org_id"))

    in_order = Window.partitionBy("uuid").orderBy("segment")
    goes_on = (F.lag("segment").over(in_order) == F.col("segment") - 1) & (F.lag("org_id").over(in_order) == F.col("org_id"))
    runs = won.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(in_order))
    stretches = runs.groupBy("uuid", "run", "org_id").agg(F.min_by("at", "segment").alias("valid_from"), F.max_by("until", "segment").alias("valid_to"))
    names = src.organizations().select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    return stretches.join(names, "org_id", "left").select(
        "uuid", "valid_from", "valid_to", "org_id", F.coalesce("org_name", F.lit(UNKNOWN_ORG)).alias("org_name")
    )


def employer_suggestions(src: Sources) -> DataFrame:
    """For each identity without any employment, the organisation where most people of its email domain worked.

    ``share`` is their part of all people of the domain that were ever employed anywhere.
    """
    domain = F.nullif(F.lower(F.regexp_replace(F.regexp_extract("email", r"@([^@]*)\z", 1), r"(?U)^\s+|\s+$", "")), F.lit(""))
    people = src.identities().select("uuid", domain.alias("domain"))
    employed = src.enrollments().select("uuid", F.col("organization_id").alias("org_id")).distinct()
    known = people.filter("domain IS NOT NULL")
    totals = known.join(employed, "uuid", "left_semi").groupBy("domain").agg(F.count(F.lit(1)).alias("total"))
    organizations = src.organizations().select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    colleagues = known.join(employed, "uuid").join(organizations, "org_id").groupBy("domain", "org_id", "org_name").agg(
        F.count_distinct("uuid").alias("colleagues")
    )
    best = first_per_key(colleagues, ["domain"], [F.desc("colleagues"), F.asc("org_id")]).join(totals, "domain")
    commits = commit_document_columns(src, ["author_uuid"]).groupBy(F.col("author_uuid").alias("uuid")).agg(F.count(F.lit(1)).alias("commits"))
    open_ones = people.join(employed, "uuid", "left_anti").join(commits, "uuid", "left").join(best, "domain", "left")
    return open_ones.select(
        "uuid", "domain", F.coalesce("commits", F.lit(0)).alias("commits"), "org_id", "org_name",
        F.coalesce("colleagues", F.lit(0)).alias("colleagues"), (F.col("colleagues") / F.col("total")).alias("share"),
    )
