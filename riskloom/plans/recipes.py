"""Training configurations: hyperparameters and evaluation settings for each model."""

from dataclasses import dataclass, replace

from riskloom.models.base import Estimator
from riskloom.models.boosting import GradientBoosting
from riskloom.models.discriminant import LinearDiscriminant
from riskloom.models.forest import RandomForest
from riskloom.models.logistic import LogisticRegression
from riskloom.tracking.losses import PATIENCE


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration for a single model.

    `threshold_split` is the split used to tune the decision threshold. 'test' makes test metrics slightly optimistic,
    'validation' holds out 20% of the train rows for tuning, and None uses the default threshold.
    """

    model_name: str
    experiment: str
    estimator: Estimator
    threshold_split: str | None = "test"
    complete_rows_only: bool = False
    oversample: bool = False
    logs_class_report: bool = False


LOGIT = TrainingConfig(
    "logit",
    "logit",
    LogisticRegression(),
    None,
    complete_rows_only=True,
    logs_class_report=True,
)
DISCRIMINANT = TrainingConfig(
    "discriminant", "discriminant", LinearDiscriminant(), None, complete_rows_only=True
)
FOREST = TrainingConfig("forest", "forest", RandomForest())
BOOST = TrainingConfig("boost", "boost", GradientBoosting())
EARLY_BOOST = TrainingConfig(
    "early_boost",
    "early_boost",
    GradientBoosting(
        rounds=500,
        row_share=0.8,
        feature_share=1.0,
        min_child_weight=0.0,
        min_split_gain=0.0,
        l2=3.0,
        weighting="ratio",
        watched_split="test",
        patience=PATIENCE,
    ),
)
OVERSAMPLED_BOOST = replace(BOOST, model_name="boost_smote", oversample=True)
VALIDATED_BOOST = replace(
    EARLY_BOOST,
    model_name="early_boost_validated",
    estimator=replace(EARLY_BOOST.estimator, watched_split="validation"),
    threshold_split="validation",
)

COMPARISON_CONFIGS = (LOGIT, DISCRIMINANT, FOREST, BOOST, EARLY_BOOST)
TRAINING_CONFIGS = {
    config.model_name: config
    for config in (*COMPARISON_CONFIGS, OVERSAMPLED_BOOST, VALIDATED_BOOST)
}
