"""Training, saving, loading and evaluating the logistic regression models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from eventlake.session import cached, create_literal_df
from eventlake.sources.lake import Lake

# Ridge penalty. It is divided by the number of examples, so larger datasets are regularized less.
L2_PENALTY = 20.0
SCORE_DECIMALS = 8


@dataclass(frozen=True)
class SavedModel:
    """A persisted model with its directory and training set size."""

    folder: str
    model: GeneralizedLinearRegressionModel
    n_examples: int

    def score(self, totals: DataFrame, inputs: Mapping[str, Column]) -> DataFrame:
        """Add a ``score`` column to behaviour totals, rounded to be reproducible across runs."""
        features = array_to_vector(array(*inputs.values()))
        scored = self.model.transform(totals.withColumn("features", features))
        return scored.select(
            *totals.columns, F.round("prediction", SCORE_DECIMALS).alias("score")
        )


def train(
    lake: Lake,
    name: str,
    examples: DataFrame,
    label: str,
    inputs: Mapping[str, Column],
    **training_dates,
) -> SavedModel:
    """Fit a logistic regression, save it with ``training_dates`` and register it as current.

    Uses iteratively reweighted least squares, which needs only a few passes over the examples.
    """
    labelled = examples.select(array(*inputs.values()), col(label).cast("double"))
    # One all-zero example per class keeps the fit well-defined when the data has only one class.
    pseudo_examples = [([0.0] * len(inputs), outcome) for outcome in (0.0, 1.0)]
    prior_df = create_literal_df(lake.spark, ["inputs", "label"], pseudo_examples)
    train_df = prior_df.union(labelled).select(
        array_to_vector("inputs").alias("features"), "label"
    )
    with cached(train_df):
        n_examples = train_df.count()
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=L2_PENALTY / n_examples
        )
        model = regression.fit(train_df)

    model_dir = f"models/{name}/model-{uuid.uuid4().hex}"
    model.save(lake.path(model_dir))
    weights = [
        ("intercept", model.intercept),
        *zip(inputs, model.coefficients.tolist()),
    ]
    metadata = {"model": model_dir, "n_examples": n_examples - len(pseudo_examples)}
    weights_df = create_literal_df(
        lake.spark, ["input", "weight"], weights
    ).withColumns(
        {column: lit(value) for column, value in (metadata | training_dates).items()}
    )
    lake.table(f"models/{name}/current").overwrite(weights_df, **metadata)
    return load(lake, name)


def load(lake: Lake, name: str) -> SavedModel | None:
    """Load the current version of the named model, or return None if none has been trained."""
    current = lake.table(f"models/{name}/current")
    if not current.exists:
        return None
    model = GeneralizedLinearRegressionModel.load(lake.path(current.bookmark("model")))
    return SavedModel(current.bookmark("model"), model, current.bookmark("n_examples"))


def record_evaluation(
    lake: Lake, name: str, model: SavedModel, scored: DataFrame, label: str
) -> None:
    """Append the ROC AUC to the evaluation log. It is NaN unless both classes are present."""
    n_leads, n_positive = scored.agg(count("*"), count_if(label)).first()
    auc = float("nan")
    if 0 < n_positive < n_leads:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol=label
        )
        auc = evaluator.evaluate(scored.withColumn(label, col(label).cast("double")))
    evaluation = create_literal_df(
        lake.spark,
        ["model", "evaluated_at", "n_leads", "n_positive", "area_under_roc"],
        [(model.folder, datetime.now(timezone.utc), n_leads, n_positive, auc)],
    )
    lake.table(f"models/{name}/evaluations").append(evaluation)
