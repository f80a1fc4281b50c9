"""Approximate panels within their stated error, and the bot classifier on held-out rows."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import make_sources, ts
from forgelens.plans import activity as A
from forgelens.plans import bots as B
from forgelens.plans import commits as C
from forgelens.plans import reviews as R
from forgelens.sources import Sources


def test_distinct_authors_estimate_is_close(spark, small_dir):
    src = Sources.at(spark, small_dir)
    docs = C.commit_documents(src)
    exact = docs.filter(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(
        F.count_distinct("author_uuid").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = A.distinct_authors_approx(src, docs).join(exact, "repo_id").collect()
    assert rows
    within = sum(abs(r.authors - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)
    assert all(1 <= r.authors <= r.commits for r in rows)


def test_percentiles_are_values_within_rank_error(spark, small_dir):
    src = Sources.at(spark, small_dir)
    docs = R.review_documents(src)
    approx = {r.project: r for r in A.review_time_percentiles_approx(src, docs).collect()}
    values: dict = {}
    for r in docs.filter(F.col("timeopen").isNotNull()).select("project", "timeopen").collect():
        values.setdefault(r.project, []).append(r.timeopen)
    for project, vals in values.items():
        got = approx[project]
        assert got.reviews == len(vals)
        n = len(vals)
        for q, v in ((0.5, got.p50), (0.9, got.p90)):
            assert v in vals
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_bot_classifier_learns_planted_behaviour(spark):
    # Made-up people: bots vote "Verified" on many reviews, humans mostly comment.
    rnd = random.Random(5)
    identities, people, changes, issues = [], [], [], []
    change_id = 0
    for i in range(300):
        bot = 1 if i % 6 == 0 else 0
        label = None if i % 10 == 9 else bot
        uuid = f"u{i:04d}"
        identities.append((uuid, f"name {i}", None, label))
        people.append((i, "scr", uuid))
        for _ in range(rnd.randint(20, 40) if bot else rnd.randint(1, 8)):
            field = "Verified" if bot and rnd.random() < 0.9 else rnd.choice(["Code-Review", "status"])
            issue = rnd.randint(1, 50)
            changes.append((change_id, issue, field, "1", "1", i, ts("2015-01-02")))
            change_id += 1
    for n in range(1, 51):
        issues.append((n, str(n), "s", 0, ts("2015-01-01"), "NEW", 1, "master", "u", "I", "p"))
    src = make_sources(spark, identities=identities, people_uidentities=people, changes=changes, issues=issues)
    features = B.identity_features(src).cache()
    labelled = features.filter(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.7, 0.3], seed=3)
    model = B.fit_bot_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    accuracy = scored.filter(F.col("prediction") == F.col("label")).count() / scored.count()
    assert auc > 0.95 and accuracy > 0.9
    out = B.bot_account_classifier(src).collect()
    assert len(out) == 30
    assert all(0.0 <= r.bot_probability <= 1.0 and r.predicted_bot in (0, 1) for r in out)
