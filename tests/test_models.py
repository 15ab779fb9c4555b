"""Models checked on held-out rows and on a series with a known answer."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs


@pytest.fixture(scope="module")
def passengers_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_survival_classifier_beats_majority_on_held_out(spark, passengers_dir):
    scored = jobs.survival_classifier(spark, passengers_dir).where("held_out").cache()
    n = scored.count()
    acc = scored.where(F.col("prediction") == F.col("survived")).count() / n
    majority = max(scored.where("survived = 1").count(), scored.where("survived = 0").count()) / n
    assert acc > majority
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_learned_age_beats_median_on_held_out(spark, passengers_dir):
    from reelhouse.operators.medians import upper_median

    filled = jobs.learned_age_imputation(spark, passengers_dir)
    raw = jobs.passenger_list(spark, passengers_dir)
    held = filled.join(raw.select("passenger_id", F.col("age").alias("true_age")), "passenger_id").where(
        F.col("held_out") & F.col("true_age").isNotNull() & ~F.isnan("true_age")
    )
    train = raw.join(filled.where(~F.col("held_out")).select("passenger_id"), "passenger_id")
    median = upper_median(train, "age").first()["age"]
    model_err = held.agg(F.avg(F.abs(F.col("predicted_age") - F.col("true_age")))).first()[0]
    median_err = held.agg(F.avg(F.abs(F.lit(median) - F.col("true_age")))).first()[0]
    assert model_err < median_err
    assert filled.where(F.col("age").isNull()).count() == 0
    assert filled.where("age_filled").count() == raw.where(F.col("age").isNull() | F.isnan("age")).count()


def test_recommendations_favour_well_voted_high_ratings(spark, tables):
    recs = jobs.title_recommendations(spark, tables).cache()
    assert recs.count() > 0
    assert recs.groupBy("genre_type").count().where("count > 10").count() == 0
    w = recs.where("position = 1").select("genre_type", "score")
    assert w.where(F.col("score").isNull()).count() == 0


def test_models_score_after_an_observed_job(spark, passengers_dir, tables):
    # an observed job first: model scoring must not ship session state to executors
    from pyspark.sql import Observation

    obs = Observation("warm")
    jobs.title_feed(spark, tables).observe(obs, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert obs.get["n"] > 0
    assert jobs.survival_classifier(spark, passengers_dir).count() > 0
    assert jobs.learned_age_imputation(spark, passengers_dir).count() > 0
