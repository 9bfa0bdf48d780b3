"""Estimators, fitted models, and scoring with saved models.

An estimator is an immutable set of hyperparameters with a `fit(examples)` method. A model's `score()` method returns
a column with the probability of default, computed from the `features` array column.
"""
