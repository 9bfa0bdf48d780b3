"""Jobs that merge the application feed into the loan table and score it with a newly trained model."""

import logging

from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns
from riskloom.models.base import Estimator
from riskloom.models.logistic import LogisticRegression
from riskloom.models.persistence import save_model
from riskloom.operators.cleaning import (
    clean_loans,
    clean_values,
    first_version_per_loan,
)
from riskloom.operators.encoding import FeatureSpec, fit_specification
from riskloom.operators.examples import Examples
from riskloom.operators.frames import compact_partitions, latest_per_key
from riskloom.schema import ATTRIBUTE_COLUMNS, HAS_LABEL, LABEL
from riskloom.session import checkpoint_frame
from riskloom.sources.stored import StoredTable

log = logging.getLogger(__name__)

MESSAGE_ORDER = ("submitted_at", "message_id")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages. Redeliveries are exact copies, and comparing whole rows avoids a sort."""
    return messages.distinct()


def clean_messages(messages: DataFrame) -> DataFrame:
    """Clean message values and drop duplicates."""
    return deduplicate_messages(clean_values(messages))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each loan, with cleaned values."""
    return clean_values(
        latest_per_key(
            messages.where("loan_id IS NOT NULL"), ["loan_id"], MESSAGE_ORDER
        )
    )


def merge_updates(
    raw_loans: DataFrame, messages: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert `messages` into the `loans` table, initialising it from `raw_loans` on the first call.

    A loan's latest message overwrites all its attributes but preserves its label. Only affected loans are written.
    An older message never overwrites a newer one, so batches can be replayed or arrive out of order.
    """
    spark = messages.sparkSession
    loans_table = StoredTable(spark, f"{output_dir}/loans")
    if not loans_table.version():
        initial_metadata = aliased_columns(
            origin="'kept'", message_id="bigint(NULL)", submitted_at="timestamp(NULL)"
        )
        initial_loans = first_version_per_loan(raw_loans, [*ATTRIBUTE_COLUMNS, LABEL])
        loans_table.replace(
            initial_loans.select(
                "loan_id", *initial_metadata, *ATTRIBUTE_COLUMNS, LABEL
            )
        )
    quarantine = StoredTable(spark, f"{output_dir}/quarantine/without_loan_id")
    all_records = raw_loans.unionByName(
        deduplicate_messages(messages), allowMissingColumns=True
    )
    quarantine.upsert(
        compact_partitions(all_records.where("loan_id IS NULL")),
        ["row_no", "message_id"],
    )

    current_loans = loans_table.read()
    existing_labels = current_loans.where("origin <> 'inserted'").selectExpr(
        "loan_id", LABEL, "'updated' AS origin"
    )
    changes = (
        get_latest_messages(messages)
        .join(existing_labels, "loan_id", "left")
        .fillna({"origin": "inserted"})
    )
    loans_table.upsert(
        changes.select(*current_loans.columns), ["loan_id"], newest_by=MESSAGE_ORDER
    )
    return loans_table.read()


def train_on_raw_loans(
    raw_loans: DataFrame, model_path: str, estimator: Estimator = LogisticRegression()
) -> bool:
    """Fit encoding, scaling and a model on all complete, labelled loans and save them together.

    Returns False without saving if either class is missing from those loans.
    """
    loans = checkpoint_frame(clean_loans(raw_loans))
    spec_df = fit_specification(loans)
    spec = FeatureSpec.from_table(spec_df)
    encoded = spec.encode(loans.where(HAS_LABEL)).selectExpr(
        "row_no", "'train' AS split", LABEL, "features"
    )
    examples = Examples.of(checkpoint_frame(encoded), ["row_no"], spec.names).complete()
    if not examples.has_both_labels("train"):
        log.warning("No model was trained: the complete loans need both labels.")
        return False
    save_model(
        raw_loans.sparkSession,
        model_path,
        estimator.fit(examples).model,
        specification=spec_df,
    )
    return True
