"""Saving and loading fitted models as plain tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.confusion import predicts_default
from riskloom.models.base import Model
from riskloom.models.linear import MAX_FEATURES, LinearModel
from riskloom.models.trees import MAX_NODES, Node, TreeEnsemble
from riskloom.operators.encoding import FeatureSpec
from riskloom.operators.frames import collect_at_most
from riskloom.sources.stored import StoredTable


@dataclass(frozen=True)
class SavedModel:
    """A model with its decision threshold (None for the default rule) and optional feature specification and name."""

    model: Model
    threshold: float | None = None
    specification: FeatureSpec | None = None
    name: str | None = None

    def score_features(self, df: DataFrame) -> DataFrame:
        """Replace the `features` column with `score` and `prediction`."""
        scored_df = df.withColumn("score", self.model.score()).drop("features")
        return scored_df.withColumn(
            "prediction", F.expr(f"int({predicts_default(self.threshold)})")
        )

    def score_loans(self, cleaned_df: DataFrame) -> DataFrame:
        """Encode the cleaned attributes as in training and replace them with `n_unseen`, `score` and `prediction`."""
        return self.score_features(self.required_specification().encode(cleaned_df))

    def required_specification(self) -> FeatureSpec:
        """Return the feature specification or raise if it is missing. Without it, only encoded rows can be scored."""
        if self.specification is None:
            raise ValueError("This model was saved without a feature specification.")
        return self.specification


def save_model(
    spark: SparkSession,
    path: str,
    model: Model,
    threshold: float | None = None,
    specification: DataFrame | None = None,
    name: str | None = None,
) -> DataFrame:
    """Overwrite the model at `path` and return its stored coefficients or nodes.

    The model is written last and records its feature specification version, so the two can never be mismatched.
    """
    properties = {
        "name": name,
        "kind": model.kind,
        "intercept": model.intercept,
        "threshold": threshold,
        "feature_names": list(model.feature_names),
    }
    if specification is not None:
        spec_table = StoredTable(spark, f"{path}/feature_spec")
        spec_table.replace(specification)
        properties["specification_version"] = spec_table.version()
    return StoredTable(spark, path).replace(
        model.to_table(spark).coalesce(1), properties=properties
    )


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the latest model written to `path` by `save_model`."""
    model_table = StoredTable(spark, path)
    model_df = model_table.read()
    properties = model_table.properties()
    feature_names = properties["feature_names"]
    intercept = properties["intercept"]
    if properties["kind"] == "linear":
        weights = dict(
            zip(
                *collect_at_most(model_df, MAX_FEATURES + 1, "terms")
                .to_pydict()
                .values()
            )
        )
        model = LinearModel(
            feature_names, [weights[name] for name in feature_names], intercept
        )
    else:
        nodes = [
            Node(**row)
            for row in collect_at_most(model_df, MAX_NODES, "nodes").to_pylist()
        ]
        model = TreeEnsemble(properties["kind"], feature_names, nodes, intercept)
    specification = None
    if version := properties.get("specification_version"):
        specification = FeatureSpec.from_table(
            StoredTable(spark, f"{path}/feature_spec").read(version)
        )
    return SavedModel(
        model, properties["threshold"], specification, properties.get("name")
    )
