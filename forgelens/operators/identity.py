"""Resolving source-local people to merged identities and employers.

The bridge maps ``(source, people_id)`` to a ``uuid``. Joins against it are plain
equi-joins; Spark picks broadcast or sort-merge at run time from the measured
sizes, and adaptive execution splits a hot key (a bot with millions of commits)
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.sources import Sources


def bridge(src: Sources, source: str) -> DataFrame:
    """Bridge rows ``(people_id, uuid)`` of one source, compared exactly.

    Exact repeats of a row are kept: a person with two bridge rows yields two
    matches, as the joins of the datasets expect.
    """
    people = src.people()
    return people.filter(F.col("source") == F.lit(source)).select("people_id", "uuid")


def registered(src: Sources) -> DataFrame:
    """The registered uuids, one column."""
    return src.identities().select("uuid")


def registered_bridge(src: Sources, source: str) -> DataFrame:
    """Bridge rows whose uuid is registered in identities."""
    return bridge(src, source).join(registered(src), "uuid", "left_semi")


def profiled_bridge(src: Sources, source: str) -> DataFrame:
    """:func:`registered_bridge` with the profile: ``(people_id, uuid, name, bot)``."""
    return bridge(src, source).join(profiles(src), "uuid", "inner")


def profiles(src: Sources) -> DataFrame:
    """``(uuid, name, bot)`` of every registered identity; name and bot may be NULL."""
    return src.identities().select("uuid", "name", F.col("is_bot").alias("bot"))


def with_profile(people: DataFrame, src: Sources) -> DataFrame:
    """Adds name and bot flag to a one-column frame of uuids."""
    return people.join(profiles(src), "uuid", "left")


def enrollment_candidates(facts: DataFrame, src: Sources, uuid_col: str = "uuid") -> DataFrame:
    """Pairs each fact row with every enrollment of its uuid, or with none.

    Adds ``organization_id``, ``start`` and ``end`` (all NULL without enrollment).
    The join is on the uuid only; the interval test is applied afterwards by
    :func:`in_period`, which is what makes an author whose periods all miss the
    date lose the commit.
    """
    periods = src.enrollments().select(
        F.col("uuid").alias("_e_uuid"), "organization_id", "start", "end"
    )
    joined = facts.join(periods, F.col(uuid_col) == F.col("_e_uuid"), "left")
    return joined.drop("_e_uuid")


def in_period(date_col: str = "date") -> Column:
    """Survives with no enrollment, a NULL start, or ``start < date < end`` (both strict).

    A NULL end with a known start fails.
    """
    d = F.col(date_col)
    start, end = F.col("start"), F.col("end")
    return F.coalesce(start.isNull() | ((start < d) & (d < end)), F.lit(False))

