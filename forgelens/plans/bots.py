"""Guessing the bot flag of identities that have none, from how they act.

Per merged identity, activity features are aggregated from its commits (through
the ``scm`` bridge) and its review submissions and changes (through the ``scr``
bridge): volume, spread over repositories, reviews and hours of the day, message
shape, how repetitive the messages are, and which kinds of review votes it casts.
A logistic regression (Spark ML) is trained on identities with a known flag,
weighted so that the rare bots count as much as the many humans, and applied to
the identities without one. Every step is a grouped aggregation or a distributed
model fit; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators import bridge
from forgelens.runtime import ensure_checkpoint_dir
from forgelens.sources import Sources

FEATURES = [
    "log_commits", "repos", "mean_message_length", "multiline_share", "active_hours",
    "top_subject_share", "log_submitted", "log_changes", "verified_share", "review_vote_share",
    "changes_per_review",
]


def identity_features(src: Sources) -> DataFrame:
    """One row per registered identity: ``uuid``, ``label`` (the bot flag or NULL) and features."""
    ids = src.identities().select("uuid", F.col("is_bot").cast("double").alias("label"))
    scm = bridge(src, "scm").distinct().withColumnRenamed("people_id", "author_id")
    scr = bridge(src, "scr").distinct()

    # Messages can be long: only what the features need of them goes through the join.
    subject = F.lower(F.split(F.ltrim(F.coalesce(F.col("message"), F.lit(""))), r"\s+").getItem(0))
    commits = src.scmlog().select(
        "author_id", "repository_id", F.hour("author_date").alias("hour"), F.length("message").alias("length"),
        F.when(F.col("message").contains("\n"), 1.0).otherwise(0.0).alias("multiline"), F.xxhash64(subject).alias("w"),
    ).join(scm, "author_id")
    by_subject = commits.groupBy("uuid", "w").agg(F.count(F.lit(1)).alias("n"))
    top_subject = by_subject.groupBy("uuid").agg(F.max("n").alias("_top"), F.sum("n").alias("_all"))
    commit_stats = commits.groupBy("uuid").agg(
        F.log1p(F.count(F.lit(1))).alias("log_commits"),
        F.count_distinct("repository_id").alias("repos"),
        F.avg("length").alias("mean_message_length"),
        F.avg("multiline").alias("multiline_share"),
        F.count_distinct("hour").alias("active_hours"),
    ).join(
        top_subject.select("uuid", (F.col("_top") / F.col("_all")).alias("top_subject_share")), "uuid", "left"
    )

    submitted = (
        src.issues().select(F.col("submitted_by").alias("people_id")).join(scr, "people_id")
        .groupBy("uuid").agg(F.log1p(F.count(F.lit(1))).alias("log_submitted"))
    )
    changes = src.changes().select(F.col("changed_by").alias("people_id"), "issue_id", "field").join(scr, "people_id")
    change_stats = changes.groupBy("uuid").agg(
        F.log1p(F.count(F.lit(1))).alias("log_changes"),
        F.avg(F.when(F.col("field") == "Verified", 1.0).otherwise(0.0)).alias("verified_share"),
        F.avg(F.when(F.col("field") == "Code-Review", 1.0).otherwise(0.0)).alias("review_vote_share"),
        (F.count(F.lit(1)) / F.count_distinct("issue_id")).alias("changes_per_review"),
    )
    joined = ids.join(commit_stats, "uuid", "left").join(submitted, "uuid", "left").join(
        change_stats, "uuid", "left"
    )
    return joined.fillna(0.0, subset=FEATURES).select(
        "uuid", "label", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )


def _weighted(labelled: DataFrame) -> DataFrame:
    """Adds ``weight``: each class weighs as much in total as the other."""
    share = labelled.agg(F.avg("label").alias("p")).scalar()
    return labelled.withColumn(
        "weight",
        F.when(F.col("label") == 1.0, 0.5 / F.greatest(share, F.lit(1e-6)))
        .otherwise(0.5 / F.greatest(1.0 - share, F.lit(1e-6))),
    )


def fit_bot_model(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """A class-weighted logistic regression over the scaled activity features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg, maxIter=100),
    ])
    return pipeline.fit(_weighted(features.filter(F.col("label").isNotNull())))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(uuid, bot_probability, predicted_bot)`` per row of ``features``."""
    scored = model.transform(features)
    return scored.select(
        "uuid",
        vector_to_array("probability")[1].alias("bot_probability"),
        F.col("prediction").cast("long").alias("predicted_bot"),
    )


def bot_account_classifier(src: Sources) -> DataFrame:
    """Predicted bot flag of every identity whose flag is unknown."""
    ensure_checkpoint_dir(src.spark)
    features = identity_features(src).checkpoint()  # read by the class shares, the fit and the scoring
    model = fit_bot_model(features)
    return score(model, features.filter(F.col("label").isNull()))
