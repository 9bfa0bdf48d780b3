"""Training examples that store features and label in one keyed row, so nothing depends on row order."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite
from riskloom.functions.sql import array_of, is_one_of, literal, aliased_columns, quoted
from riskloom.operators.frames import compact_partitions
from riskloom.operators.splitting import build_holdout_condition
from riskloom.schema import HAS_LABEL, LABEL, SPLITS
from riskloom.session import checkpoint_frame, stage_as_parquet

# Features are never NaN, so searching for NaN returns null if any element is null and false otherwise.
IS_COMPLETE = "isnotnull(array_contains(features, double('nan')))"


def feature_columns(features_df: DataFrame) -> list[str]:
    """Return the feature columns of a prepared table: everything except `row_no` and `split`."""
    return [name for name in features_df.columns if name not in ("row_no", "split")]


def pack_features(features_df: DataFrame) -> DataFrame:
    """Return `row_no`, `split` and a `features` array in which missing and non-finite values are null."""
    features_expr = array_of(
        finite(quoted(name)) for name in feature_columns(features_df)
    )
    return features_df.selectExpr("row_no", "split", f"{features_expr} AS features")


@dataclass(frozen=True)
class Examples:
    """A dataset with unique `keys`, a `split`, a 0/1 label and `features`, along with its row counts."""

    frame: DataFrame
    keys: tuple[str, ...]
    feature_names: tuple[str, ...]
    tally: Mapping[tuple[str, int, bool], int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], feature_names: Sequence[str]
    ) -> "Examples":
        """Wrap `df` with counts by split, label and completeness. It is read repeatedly: pass a scan or checkpoint."""
        counts = (
            df.groupBy("split", LABEL, *aliased_columns(complete=IS_COMPLETE))
            .count()
            .collect()
        )
        return cls(
            df,
            tuple(keys),
            tuple(feature_names),
            {row[:3]: row["count"] for row in counts},
        )

    @classmethod
    def from_tables(
        cls,
        features_df: DataFrame,
        labels_df: DataFrame,
        splits: Sequence[str] = SPLITS,
    ) -> "Examples":
        """Build examples for `splits` by joining prepared features to valid labels on `row_no`."""
        labelled_df = (
            pack_features(features_df)
            .where(is_one_of("split", splits))
            .join(labels_df.where(HAS_LABEL), "row_no")
        )
        return cls.of(
            stage_as_parquet(labelled_df, ["split"]),
            ["row_no"],
            feature_columns(features_df),
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.feature_names)

    def rows(self, split: str) -> DataFrame:
        """Return the rows in `split`."""
        return self.frame.where(f"split = {literal(split)}")

    def label_counts(self, split: str) -> Counter:
        """Return the row count per label in `split`."""
        counts = Counter()
        for (split_name, label, _), count in self.tally.items():
            if split_name == split:
                counts[label] += count
        return counts

    def count(self, split: str) -> int:
        """Return the number of rows in `split`."""
        return self.label_counts(split).total()

    def has_both_labels(self, *splits: str) -> bool:
        """Return whether each of `splits` contains both labels."""
        return all(len(self.label_counts(split)) == 2 for split in splits)

    def complete(self) -> "Examples":
        """Return the examples with no missing features."""
        counts = {
            (split, label, is_complete): n
            for (split, label, is_complete), n in self.tally.items()
            if is_complete
        }
        return replace(self, frame=self.frame.where(IS_COMPLETE), tally=counts)

    def incomplete_rows(self) -> DataFrame:
        """Return the rows with missing features, which `complete` filters out."""
        return compact_partitions(self.frame.where(f"NOT {IS_COMPLETE}"))

    def with_validation_split(self) -> "Examples":
        """Move a stratified 20% of the training rows to the 'validation' split."""
        is_holdout = f"split = 'train' AND {build_holdout_condition(self.rows('train'), self.keys)}"
        split_df = self.frame.withColumn(
            "split", F.expr(f"if({is_holdout}, 'validation', split)")
        )
        return Examples.of(split_df, self.keys, self.feature_names)


def shape_report(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Report label counts and incomplete and unlabelled row counts per split, plus the total of orphan labels."""
    completeness_df = pack_features(features_df).selectExpr(
        "row_no", "split", f"{IS_COMPLETE} AS complete"
    )
    count_cols = aliased_columns(
        n_rows="count(*)",
        n_label_0=f"count_if({LABEL} = 0)",
        n_label_1=f"count_if({LABEL} = 1)",
        n_other_label=f"count_if(NOT {HAS_LABEL})",
        n_unlabelled=f"count_if({LABEL} IS NULL)",
        n_incomplete="count_if(NOT complete)",
    )
    # Labels without a matching feature row have a null split after the full outer join.
    split_counts_df = checkpoint_frame(
        completeness_df.join(labels_df, "row_no", "full")
        .groupBy("split")
        .agg(*count_cols)
    )
    orphan_counts = split_counts_df.where("split IS NULL").first()
    return split_counts_df.where("split IS NOT NULL").select(
        "*",
        *aliased_columns(
            feature_count=str(len(feature_columns(features_df))),
            default_rate="try_divide(n_label_1, n_label_0 + n_label_1)",
            n_orphan_labels=f"{orphan_counts.n_rows if orphan_counts else 0}L",
        ),
    )
