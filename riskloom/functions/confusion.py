"""Decision rules and metrics derived from the confusion counts `tp`, `fp`, `fn` and `tn`."""

from riskloom.functions.numeric import ratio
from riskloom.functions.sql import literal
from riskloom.schema import LABEL

DEFAULT_THRESHOLD = 0.5

# The default threshold is exclusive, so a score of exactly 0.5 predicts 0. An explicit threshold is inclusive.
ABOVE_DEFAULT = f"score > {DEFAULT_THRESHOLD}D"
REACHES_THRESHOLD = "score >= threshold"

ACCURACY = ratio("tp + tn", "tp + fp + fn + tn")
PRECISION = ratio("tp", "tp + fp")
RECALL = ratio("tp", "tp + fn")
F1 = ratio("2 * tp", "2 * tp + fp + fn")
FALSE_POSITIVE_RATE = ratio("fp", "fp + tn")

METRICS = {"accuracy": ACCURACY, "precision": PRECISION, "recall": RECALL, "f1": F1}


def predicts_default(threshold: float | None) -> str:
    """Return the SQL predicate for a predicted loan default at `threshold`, using the default rule if it is None."""
    return ABOVE_DEFAULT if threshold is None else f"score >= {literal(threshold)}"


def confusion_counts(predicate: str) -> dict[str, str]:
    """Return SQL aggregates for the four confusion counts, where `predicate` marks a positive prediction."""
    return {
        "tp": f"count_if({LABEL} = 1 AND ({predicate}))",
        "fp": f"count_if({LABEL} = 0 AND ({predicate}))",
        "fn": f"count_if({LABEL} = 1 AND NOT ({predicate}))",
        "tn": f"count_if({LABEL} = 0 AND NOT ({predicate}))",
    }
