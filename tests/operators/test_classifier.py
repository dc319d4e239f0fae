import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from hoptally.operators.classifier import TermClassifier


def test_probabilities_match_fitted_model_and_approximate_true_rates(spark):
    train_df = spark.range(7000).selectExpr(
        "id % 7 AS kind", "id % 10 < kind + 2 AS label", "array(-kind, 1) AS terms"
    )
    classifier = TermClassifier.fit(
        train_df, F.col("terms"), F.col("label"), slots=1024, penalty=1e-6
    )
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1024
    ).transform(train_df.limit(7))
    scored_df = classifier.model.transform(features_df).select(
        "kind", "probability", classifier.probability()
    )
    for kind, model_probabilities, probability in scored_df.collect():
        assert probability == pytest.approx(model_probabilities[1])
        assert probability == pytest.approx((kind + 2) / 10, abs=0.01)


def test_slow_fit_runs_until_objective_converges(spark):
    terms_expr = "transform(sequence(1, 6), n -> int(pmod(hash(id, n), n * n * n)) * 10 + n) AS terms"
    train_df = spark.range(3000).selectExpr(
        terms_expr, "(terms[1] + terms[4]) % 7 < 3 OR terms[2] < 90 AS label"
    )
    model = TermClassifier.fit(
        train_df, F.col("terms"), F.col("label"), slots=1024, penalty=1e-4
    ).model
    history = model.summary.objectiveHistory
    assert len(history) > 20 and history[-1] == pytest.approx(history[-2], rel=1e-3)
