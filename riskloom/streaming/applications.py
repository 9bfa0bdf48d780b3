"""Streaming jobs for the loan application feed, which can contain late and duplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aliased_columns
from riskloom.models.catalogue import linear_scores
from riskloom.operators.cleaning import clean_values
from riskloom.operators.encoding import unpivot_categories
from riskloom.operators.frames import create_local_df
from riskloom.operators.scaling import (
    SCALER_STATISTICS,
    unpivot_features,
    reindex_by_feature,
)
from riskloom.plans.applications import (
    MESSAGE_ORDER,
    deduplicate_messages,
    get_latest_messages,
)
from riskloom.schema import FLAG_COLUMNS, NUMERIC_COLUMNS
from riskloom.session import cached, checkpoint_frame
from riskloom.sources.stored import StoredTable
from riskloom.streaming.job import (
    StreamJob,
    create_foreach_batch_job,
    deduplicate_stream,
)

# Limits on the known levels broadcast to filter the feed: number of levels, and bytes per level.
_COMMON_LEVELS = 10_000
_COMMON_LEVEL_BYTES = 1_000


def clean_application_stream(messages_df: DataFrame, output_dir: str) -> StreamJob:
    """Append cleaned, deduplicated messages to `applications`. `complete` marks those a linear model can score.

    Messages are deduplicated against the target table, so the stream is stateless.
    """
    table = StoredTable(messages_df.sparkSession, f"{output_dir}/applications")
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS + FLAG_COLUMNS
    )
    cleaned_df = clean_values(messages_df).select(
        "*", *aliased_columns(complete=is_complete)
    )

    def write_batch(batch_df: DataFrame) -> None:
        table.append_new(deduplicate_messages(batch_df), "message_id")

    return create_foreach_batch_job(
        cleaned_df, "append", write_batch, table, cleaned_df.schema, output_dir
    )


def score_application_stream(
    messages_df: DataFrame, saved_models_df: DataFrame, output_dir: str
) -> StreamJob:
    """Score each loan's latest message with every linear model and upsert the results into `scores`.

    The target table resolves each key to its latest message, so the stream is stateless.
    """
    table = StoredTable(messages_df.sparkSession, f"{output_dir}/scores")
    schema = "loan_id bigint, model_id bigint, message_id bigint, submitted_at timestamp, score double, prediction int"

    def write_batch(batch_df: DataFrame) -> None:
        score_dfs = linear_scores(
            get_latest_messages(batch_df), saved_models_df, ["loan_id", *MESSAGE_ORDER]
        )
        columns = (
            "loan_id",
            "model_id",
            "message_id",
            "submitted_at",
            "score",
            "prediction",
        )
        table.upsert(
            (df.select(*columns) for df in score_dfs),
            ["loan_id", "model_id"],
            newest_by=MESSAGE_ORDER,
        )

    return create_foreach_batch_job(
        messages_df, "append", write_batch, table, schema, output_dir
    )


def track_scaler_statistics(messages_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain counts, mean and standard deviation per numeric and flag column in `scaler`, over distinct messages."""
    feature_cols = NUMERIC_COLUMNS + FLAG_COLUMNS
    deduplicated_df = clean_values(
        deduplicate_stream(
            messages_df.select("message_id", *feature_cols), ["message_id"]
        )
    )
    stats_df = (
        unpivot_features(deduplicated_df, feature_cols)
        .groupBy("feature_no")
        .agg(*aliased_columns(**SCALER_STATISTICS))
    )
    table = StoredTable(messages_df.sparkSession, f"{output_dir}/scaler")
    schema = "feature_name string, n_values bigint, n_missing bigint, mean double, deviation double"

    def write_batch(batch_df: DataFrame) -> None:
        # Safe to collect: the batch has one row per feature.
        current_stats_df = create_local_df(
            table.spark, batch_df.collect(), batch_df.schema
        )
        table.replace(
            reindex_by_feature(current_stats_df, feature_cols).drop("feature_no")
        )

    return create_foreach_batch_job(
        stats_df, "complete", write_batch, table, schema, output_dir
    )


def unseen_levels(
    messages_df: DataFrame, raw_loans_df: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert the feed's category levels not found in `raw_loans_df` into `unseen_levels`. These encode as all zeros.

    A size-bounded broadcast anti join drops the most frequent known levels, filtering out nearly all messages before
    any shuffle or stateful operator. Other known levels are dropped after aggregation, when each is a single row.
    """
    level_keys = ["column_name", "category_level"]
    known_levels_df = checkpoint_frame(
        unpivot_categories(clean_values(raw_loans_df)).groupBy(*level_keys).count()
    )
    short_levels_df = known_levels_df.where(
        f"octet_length(category_level) <= {_COMMON_LEVEL_BYTES}"
    )
    common_levels_df = checkpoint_frame(
        short_levels_df.orderBy(F.desc("count"), *level_keys).limit(_COMMON_LEVELS)
    )
    occurrence_aggs = aliased_columns(
        n_messages="count(*)",
        first_seen="min(submitted_at)",
        last_seen="max(submitted_at)",
        first_message_id="min(message_id)",
    )
    categories_df = unpivot_categories(
        clean_values(messages_df), "message_id", "submitted_at"
    )
    candidates_df = categories_df.join(
        F.broadcast(common_levels_df), level_keys, "left_anti"
    )
    level_stats_df = (
        deduplicate_stream(candidates_df, ["message_id", "column_name"])
        .groupBy(*level_keys)
        .agg(*occurrence_aggs)
    )
    table = StoredTable(messages_df.sparkSession, f"{output_dir}/unseen_levels")

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            table.upsert(
                batch_df.join(known_levels_df, level_keys, "left_anti"), level_keys
            )

    return create_foreach_batch_job(
        level_stats_df, "update", write_batch, table, level_stats_df.schema, output_dir
    )
