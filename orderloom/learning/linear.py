"""Linear models over numeric and hashed categorical features.

Identical examples are aggregated into weighted rows before training. Feature hashing maps each
categorical value to a slot with its own coefficient, which bounds the model size regardless of
cardinality without dropping rare values.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from orderloom.sources.scratch import materialize

NUM_HASH_SLOTS = 2**20

_CELLS_PER_TASK = 200_000

# A fitted model: takes a DataFrame with the feature columns and adds an ``estimate`` column.
Model = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Features:
    """A model's feature column names. Null and unseen categorical values are treated as average."""

    categories: Sequence[str] = ()
    numbers: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """All feature column names."""
        return [*self.categories, *self.numbers]

    def slots(self) -> Column:
        """Return the hash slots of a row's non-null categorical values as an array of strings."""
        slots = (
            when(
                col(name).isNotNull(),
                pmod(xxhash64(lit(name), name), lit(NUM_HASH_SLOTS)),
            )
            for name in self.categories
        )
        return array_compact(array(*slots).cast("array<string>"))


def fit_logistic_regression(
    train_df: DataFrame, features: Features, penalty: float
) -> Model:
    """Fit a logistic regression model that predicts the probability of the boolean ``label``.

    The L2 penalty is a fixed total, so its effect shrinks as the training set grows. Unless both
    classes are present, the model predicts the smoothed base rate.
    """
    label = col("label").cast("double").alias("label")
    weighted_df = materialize(
        train_df.groupBy(*features.names, label).agg(count("*").alias("weight"))
    )
    num_rows, weight_sum, label_sum = _compute_cell_totals(weighted_df)
    if label_sum in (0, weight_sum):
        return _make_constant_model((label_sum + 1) / (weight_sum + 2))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / weight_sum,
        standardization=False,
        tol=1e-5,
    )
    return _fit(
        estimator,
        repartition_for_training(weighted_df, num_rows),
        features,
        vector_to_array(col("probability"))[1],
    )


def fit_ridge_regression(
    train_df: DataFrame, features: Features, penalty: float
) -> Model:
    """Fit a ridge regression model on the numeric ``label``. It predicts null if the training set is empty."""
    weighted_df = materialize(
        train_df.groupBy(*features.names).agg(
            avg("label").alias("label"), count("*").alias("weight")
        )
    )
    num_rows, weight_sum, label_sum = _compute_cell_totals(weighted_df)
    if num_rows < 2:
        return _make_constant_model(label_sum / weight_sum if weight_sum else None)
    estimator = LinearRegression(
        weightCol="weight", regParam=penalty / weight_sum, standardization=False
    )
    return _fit(
        estimator,
        repartition_for_training(weighted_df, num_rows),
        features,
        col("prediction"),
    )


def repartition_for_training(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition and sort by all columns so that training on the same data is deterministic."""
    num_partitions = max(1, math.ceil(num_rows / _CELLS_PER_TASK))
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    features: Features,
    output: Column,
) -> Model:
    """Fit the estimator on weighted rows, encoding only the hash slots in use (at most NUM_HASH_SLOTS)."""
    used_slots = sorted(
        slot
        for (slot,) in weighted_df.select(explode(features.slots()))
        .distinct()
        .collect()
    )
    encoder = PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(
                used_slots or ["none"], "slots", "levels"
            ),
            VectorAssembler(
                inputCols=["levels", *features.numbers], outputCol="features"
            ),
        ]
    )

    def encode_features(df: DataFrame) -> DataFrame:
        return encoder.transform(df.withColumn("slots", features.slots()))

    model = estimator.fit(encode_features(weighted_df))
    return lambda df: model.transform(encode_features(df)).select(
        *df.columns, output.alias("estimate")
    )


def _make_constant_model(value: float | None) -> Model:
    return lambda df: df.withColumn("estimate", lit(value).cast("double"))


def _compute_cell_totals(df: DataFrame) -> tuple[int, int, float]:
    """Return the row count, the total weight (number of examples) and the weighted sum of labels."""
    num_rows, weight_sum, label_sum = df.agg(
        count("*"), F.sum("weight"), F.sum(col("weight") * col("label"))
    ).first()
    return num_rows, weight_sum or 0, label_sum or 0.0
