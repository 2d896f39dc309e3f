"""Fit a regularized linear model on the training rows, save it, and score all rows with the saved copy.

Only rows whose `data_split` is 'train' are used for fitting. Categorical features are hashed, so no
vocabulary is collected and unseen categories need no special handling.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, greatest, lit, log1p, zeroifnull

from wardstar.sources.files import materialize, create_scratch_folder

NUM_HASHED_FEATURES = 2**15
MAX_ITERATIONS = 200


class ConvergenceError(UserWarning):
    """Warning emitted when training stops at the iteration limit, so the scores depend on that limit."""


@dataclass(frozen=True)
class TrainingConfig:
    """Model output path, total regularization penalty and iteration limit."""

    location: str | None
    penalty: float
    max_iterations: int


@dataclass(frozen=True)
class ModelDataset:
    """Rows to score, with their passthrough columns (`keep`), label, and numeric and categorical features.

    Numeric features should be roughly unit scale, since all coefficients share one penalty. Null numeric
    values are imputed as 0, and null categorical values form a separate category.
    """

    rows: DataFrame
    keep: Sequence[str]
    label: Column
    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]


def predict_probability(
    dataset: ModelDataset, output_col: str, config: TrainingConfig
) -> DataFrame:
    """Return the passthrough columns and the probability that the label is true, or 0.5 without training data."""
    estimator = LogisticRegression(family="binomial")
    scored = _fit_and_score(
        dataset, estimator, config, vector_to_array("probability")[1]
    )
    return scored.select(*dataset.keep, coalesce("score", lit(0.5)).alias(output_col))


def predict_log_linear(
    dataset: ModelDataset, output_col: str, config: TrainingConfig
) -> DataFrame:
    """Return the passthrough columns and a prediction of the non-negative label, or 0 without training data.

    The model is fit on the log-transformed label, which makes effects multiplicative and limits the
    influence of a long tail, so predictions are close to the median.
    """
    log_dataset = replace(dataset, label=log1p(dataset.label))
    scored = _fit_and_score(
        log_dataset, LinearRegression(solver="l-bfgs"), config, col("prediction")
    )
    return scored.select(
        *dataset.keep, greatest(expm1("score"), lit(0.0)).alias(output_col)
    )


def _fit_and_score(
    dataset: ModelDataset, estimator: Estimator, config: TrainingConfig, score: Column
) -> DataFrame:
    """Fit and save the model, then return all rows with a `score`, which is null if there are no training rows."""
    features = {
        **{
            f"{name}_value": zeroifnull(value).cast("double")
            for name, value in dataset.numbers.items()
        },
        **{
            f"{name}_kind": coalesce(value.cast("string"), lit(""))
            for name, value in dataset.categories.items()
        },
    }
    columns = {"label": dataset.label.cast("double"), **features}
    df = materialize(
        dataset.rows.withColumns(columns).select(*dataset.keep, *columns), "examples"
    )
    # Collapse identical examples into one weighted row so that each optimizer iteration scans less data.
    train_df = materialize(
        df.where(col("data_split") == "train").groupBy(*columns).count(), "training"
    )
    if not (train_count := train_df.agg(F.sum("count")).first()[0]):
        return df.withColumn("score", lit(None).cast("double"))

    # A fixed total penalty shrinks the coefficients of rare categories and has less effect as the data grows.
    estimator.setParams(
        regParam=config.penalty / train_count,
        weightCol="count",
        standardization=False,
        maxIter=config.max_iterations,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= config.max_iterations:
        warnings.warn(
            f"The fit had not converged after {config.max_iterations} iterations",
            ConvergenceError,
            stacklevel=4,
        )
    model_path = (
        config.location or f"{create_scratch_folder(df.sparkSession, 'model')}/fitted"
    )
    model.save(model_path)
    return PipelineModel.load(model_path).transform(df).withColumn("score", score)
