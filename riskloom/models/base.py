"""Shared interfaces and result types for estimators and models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.operators.examples import Examples


class Model(Protocol):
    """A fitted model whose `kind` is 'linear', 'forest' or 'boost'."""

    kind: str
    intercept: float
    feature_names: Sequence[str]

    def score(self) -> Column:
        """Return the probability of default, computed from the `features` column."""

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model's coefficients or nodes in their storage format."""


class RoundLoss(NamedTuple):
    """Mean log losses after a boosting round. `watched_loss` is class-weighted, and null without an evaluation set."""

    round_no: int
    train_loss: float
    balanced_train_loss: float
    watched_loss: float | None


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training diagnostics."""

    model: Model
    details: Mapping[str, object] = field(default_factory=dict)
    losses: Sequence[RoundLoss] = ()


class Estimator(Protocol):
    """A dataclass of hyperparameters that can fit a model."""

    def fit(self, examples: Examples) -> FitResult:
        """Fit a model on the 'train' split, which must contain both classes."""
