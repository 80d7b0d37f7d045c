"""A learned high-risk label model over cleaned transactions (Spark ML).

The stored label comes from rules on amount, country and channel plus an
unrecorded boost, so the model learns it from those inputs and the hour of day
only; the stored score and band are not features. Training is a Spark ML
pipeline (one-hot encodings, a vector assembler and logistic regression),
stored with ``PipelineModel.save`` so scoring can run apart from training.
"""

from __future__ import annotations

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.scoring import DEFAULT_RULES

LABEL = "label"
# +Infinity counts as the largest finite amount, so that its logarithm is a finite feature.
LARGEST_AMOUNT = sys.float_info.max


def feature_frame(silver: DataFrame) -> DataFrame:
    """Model inputs derived from amount, country, channel and hour only."""
    amount = F.col("amount")
    finite_amount = F.when(F.isnan(amount) | amount.isNull(), F.lit(0.0)).otherwise(
        F.least(F.greatest(amount, F.lit(0.0)), F.lit(LARGEST_AMOUNT))
    )
    large = (F.coalesce(amount > F.lit(DEFAULT_RULES.amount_threshold), F.lit(False))).cast("double")
    foreign = (
        F.col("country").isNotNull() & (F.col("country") != F.lit(DEFAULT_RULES.home_country))
    ).cast("double")
    return silver.withColumns(
        {
            "f_log_amount": F.log1p(finite_amount),
            "f_large": large,
            "f_foreign": foreign,
            "f_large_foreign": large * foreign,
            "f_country": F.coalesce(F.col("country"), F.lit("<null>")),
            "f_channel": F.coalesce(F.col("channel"), F.lit("<null>")),
            "f_hour": F.col("transaction_hour").cast("double"),
        }
    )


MODEL_INPUTS = ["f_log_amount", "f_large", "f_foreign", "f_large_foreign", "f_country", "f_channel", "f_hour"]

# L2 strength: enough to keep the near-separable rule cells from driving
# weights up for many iterations; held-out AUC is unchanged.
REG_PARAM = 0.01
MAX_ITER = 15


def label_pipeline(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> Pipeline:
    stages = [
        StringIndexer(inputCols=["f_country", "f_channel"], outputCols=["i_country", "i_channel"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["i_country", "i_channel", "f_hour"],
                      outputCols=["o_country", "o_channel", "o_hour"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["f_log_amount", "f_large", "f_foreign", "f_large_foreign", "o_country", "o_channel", "o_hour"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter, regParam=reg_param),
    ]
    return Pipeline(stages=stages)


def fit_label_model(silver: DataFrame, max_iter: int = MAX_ITER) -> PipelineModel:
    """Fit on silver rows with a stored label.

    Only the model inputs and the label are persisted (memory, then disk) for
    the indexer, encoder and optimizer passes, and released afterwards.
    """
    train = (
        feature_frame(silver.where(F.col("is_high_risk").isNotNull()))
        .withColumn(LABEL, F.col("is_high_risk").cast("double"))
        .select(*MODEL_INPUTS, LABEL)
        .persist()
    )
    try:
        return label_pipeline(max_iter).fit(train)
    finally:
        train.unpersist()


def score_with_model(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """Every silver row with its probability of the high-risk label."""
    scored = model.transform(feature_frame(silver))
    return scored.select(
        "transaction_id",
        "card_id",
        "event_time_utc_ts",
        "is_high_risk",
        vector_to_array("probability")[1].alias("p_high_risk"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted model at a new path; an existing path is an error, never
    replaced."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
