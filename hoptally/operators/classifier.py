"""Binary logistic regression on hashed features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptally.functions.columns import nested_literal
from hoptally.sources.scratch import materialize

# Relative convergence tolerance for the objective or gradient. Training has no iteration limit.
TOLERANCE = 1e-4
_MAX_LOG_ODDS = 20.0


def is_held_out(row_id: Column) -> Column:
    """Return true for ids in the 25% holdout set, selected by MD5, which must be excluded from training."""
    return F.md5(row_id.cast("string")) < "4"


@dataclass(frozen=True)
class TermClassifier:
    """Predicts a binary label from `terms`, an array of 32-bit feature hashes per row."""

    terms: Column
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        terms: Column,
        label: Column,
        slots: int,
        penalty: float,
        weight: str = "1",
    ) -> TermClassifier:
        """Train with an L2 `penalty`, after merging duplicate examples and summing their `weight`.

        Terms are hashed into `slots` features, so the model size is independent of the data.
        """
        grouped = examples.groupBy(
            terms.alias("terms"), label.cast("double").alias("label")
        )
        merged = grouped.agg(F.expr(f"sum({weight}) AS count"))
        # A pseudo-count of 0.5 per class keeps the fit well-defined when one or both classes are missing.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "array()", "double(id)", "0.5D"
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=slots
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=2**31 - 1,
            tol=TOLERANCE,
        )
        return cls(
            terms,
            regression.fit(
                hashing_tf.transform(materialize(merged, "examples").union(prior))
            ),
        )

    def probability(self) -> Column:
        """Return the positive-class probability, strictly between 0 and 1.

        Matches `model.transform` at half the cost because no vectors are built. This relies on `HashingTF`
        and `hash` using the same hash function for integers.
        """
        weights = nested_literal(
            self.model.coefficients.toArray().tolist(), "ARRAY<DOUBLE>"
        )
        num_features = F.lit(self.model.numFeatures)
        intercept = F.lit(self.model.intercept)
        log_odds = F.aggregate(
            self.terms,
            intercept,
            lambda acc, term: acc + weights[F.pmod(F.hash(term), num_features)],
        )
        return 1 / (
            1
            + F.exp(
                -F.least(
                    F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
                )
            )
        )
