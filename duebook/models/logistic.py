"""Logistic regression fitted on grouped counts, saved as a table and scored as one expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, exp, lit

from duebook.plans.sizing import collect_bounded, create_local_df
from duebook.plans.workspace import materialize
from duebook.sources.store import TableStore

Features = Mapping[str, Column]

MODEL_TABLE = "model_terms"
BASELINE_TERM = "baseline"
MAX_TERMS = 1_000

# Round to keep refits reproducible: further decimal places depend on task completion order.
DECIMAL_PLACES = 8


@dataclass(frozen=True)
class LogisticModel:
    """A model whose log-odds are a baseline plus a weighted sum of mean-centred features.

    Attributes:
        baseline: The log-odds when every feature equals its training mean.
        terms: Each feature's weight and training mean.
    """

    baseline: float
    terms: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Features, label: Column, ridge: float
    ) -> LogisticModel:
        """Fit by maximum likelihood, with a prior of variance about 1 / ``ridge`` on each weight.

        Features should have low cardinality. A single pass aggregates the rows into counts per
        feature combination, and the optimiser iterates over those counts instead of the full table.
        """
        feature_names = list(features)
        counts_df = df.groupBy(
            *(features[name].cast("double").alias(name) for name in feature_names)
        ).agg(avg(label.cast("double")).alias("label"), count("*").alias("trials"))
        # Add one pseudo-observation per class to keep the fit finite if a class never occurs.
        pseudocount_df = create_local_df(
            df.sparkSession, [(*[0.0] * len(feature_names), 0.5, 2)], counts_df.schema
        )
        train_df = materialize(counts_df.union(pseudocount_df)).dropna()
        total = F.sum("trials")
        mean_exprs = (
            F.sum(col(name) * col("trials")) / total
            for name in ("label", *feature_names)
        )
        num_trials, positive_rate, *means = train_df.agg(total, *mean_exprs).first()

        # Spark scales the penalty by the summed variance of the labels.
        reg_param = ridge / (num_trials * positive_rate * (1 - positive_rate))
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="trials", regParam=reg_param, tol=1e-3
        )
        feature_vector = array_to_vector(array(*feature_names)).alias("features")
        model = estimator.fit(train_df.select(feature_vector, "label", "trials"))
        weights = model.coefficients.toArray()
        terms = {
            name: (round(weight, DECIMAL_PLACES), round(mean, DECIMAL_PLACES))
            for name, weight, mean in zip(
                feature_names, weights.tolist(), means, strict=True
            )
        }
        return cls(
            round(model.intercept + float(weights @ means), DECIMAL_PLACES), terms
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> LogisticModel:
        """Load the latest model saved at ``root``."""
        rows = collect_bounded(TableStore(spark, root).read(MODEL_TABLE), MAX_TERMS)
        terms = {term: (weight, mean) for term, weight, mean in rows}
        baseline, _ = terms.pop(BASELINE_TERM)
        return cls(baseline, terms)

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the model at ``root`` as a table of terms, replacing any existing model."""
        terms = {BASELINE_TERM: (self.baseline, 0.0), **self.terms}
        rows = [(term, weight, mean) for term, (weight, mean) in terms.items()]
        terms_df = create_local_df(
            spark, rows, "term string, weight double, mean double"
        )
        store = TableStore(spark, root)
        store.write(MODEL_TABLE, terms_df.coalesce(1))
        store.commit()

    def contribution(self, features: Features) -> Column:
        """Sum the features' log-odds contributions relative to the baseline. Nulls contribute 0."""
        contributions = (
            coalesce((value - self.terms[name][1]) * self.terms[name][0], lit(0.0))
            for name, value in features.items()
        )
        return sum(contributions, lit(0.0))

    def probability(self, features: Features) -> Column:
        """Return the predicted probability. Feature names must match those used in training."""
        if set(features) != set(self.terms):
            raise ValueError(
                f"The model was fitted with other features: {sorted(self.terms)}"
            )
        return 1 / (1 + exp(-self.baseline - self.contribution(features)))
