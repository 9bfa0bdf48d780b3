"""Command-line interface: `riskloom <command> ...`, or `spark-submit riskloom/__main__.py <command> ...`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskloom.plans.comparison import (
    best_model_from_files,
    best_model_path,
    compare_models,
)
from riskloom.plans.preprocessing import PreparedSets, load_prepared, preprocess
from riskloom.plans.recipes import TRAINING_CONFIGS
from riskloom.plans.scoring import score_files
from riskloom.plans.training import train
from riskloom.queries import all_queries
from riskloom.session import build_session
from riskloom.sources.stored import StoredTable
from riskloom.streaming.dataset_files import load_dataset_files
from riskloom.tracking.store import RunStore

Command = Callable[[SparkSession, argparse.Namespace], object]

_ARGUMENTS = {
    "input_path": "a CSV file, a folder of CSV files, or a *.parquet table of their lines",
    "prepared_dir": "the output of 'preprocess', or a folder with X_train, X_test, y_train and y_test as CSV",
    "model_path": "a model that was saved with its feature specification",
    "data_dir": "a folder of input tables",
    "output_dir": "where the results go; earlier ones are superseded, never deleted",
}
_LACKS_LABELS = "Nothing was trained: the rows need both labels."


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active SparkSession, creating one if needed, and print its result as JSON."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(master=options.master), options
    )
    if result is not None:
        print(json.dumps(result, indent=2))


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Clean, encode, split and scale raw CSV files."""
    prepared = preprocess(
        spark,
        options.input_path,
        options.output_dir,
        options.infer_numbers,
        options.add_further,
    )
    if options.export_csv:
        PreparedSets(spark, options.output_dir).export_csv()
    return dict(sorted(prepared.groupBy("split").count().collect()))


def _train(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Fit one model on prepared rows, evaluate it and record the run."""
    examples, feature_spec = load_prepared(spark, options.prepared_dir)
    store = RunStore(spark, options.output_dir)
    record = train(examples, TRAINING_CONFIGS[options.model], store, feature_spec)
    if record is None:
        raise SystemExit(_LACKS_LABELS)
    return record | {"model_path": store.model_path(record["run_id"])}


def _compare(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    """Fit all five models on prepared rows and rank them."""
    examples, feature_spec = load_prepared(spark, options.prepared_dir)
    store = RunStore(spark, options.output_dir)
    ranking = compare_models(examples, store, specification=feature_spec)
    if not ranking:
        raise SystemExit(_LACKS_LABELS)
    return [
        record | {"model_path": store.model_path(record["run_id"])}
        for record in ranking
    ]


def _workflow(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Go from raw CSV files to the best of five models, resuming after a stop."""
    if (
        best_model_from_files(
            spark, options.input_path, options.output_dir, options.infer_numbers
        )
        is None
    ):
        raise SystemExit(_LACKS_LABELS)
    best_record = RunStore(spark, options.output_dir).chosen_model().read()
    return best_record | {"model_path": best_model_path(options.output_dir)}


def _score(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Score the loans in raw CSV files with a saved model."""
    scores = score_files(
        spark, options.model_path, options.input_path, options.output_dir
    )
    count_exprs = (
        "count(*) AS n_rows",
        "count(score) AS n_scored",
        "count_if(prediction = 1) AS n_predicted_defaults",
    )
    return scores.selectExpr(*count_exprs).first().asDict()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep loading new CSV files into one cleaned, duplicate-free table."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    load_dataset_files(spark, options.input_path, options.output_dir).start(
        **trigger
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, store its result under its name and show the first rows."""
    query = all_queries()[options.name]
    takes_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, options.data_dir, options.output_dir)
        if takes_output_dir
        else query(spark, options.data_dir)
    )
    StoredTable(spark, f"{options.output_dir}/results/{options.name}").replace(
        result
    ).show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Loan-default modelling on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_path_args(
        subparser: argparse.ArgumentParser, *names: str
    ) -> argparse.ArgumentParser:
        for name in (*names, "output_dir"):
            subparser.add_argument(name, help=_ARGUMENTS[name])
        return subparser

    preprocess_parser = add_path_args(
        add_command("preprocess", _preprocess), "input_path"
    )
    preprocess_parser.add_argument(
        "--export-csv",
        action="store_true",
        help="also write the four keyless CSV exports",
    )
    preprocess_parser.add_argument(
        "--add-further",
        action="store_true",
        help="add unknown columns that can be scaled",
    )
    train_parser = add_command("train", _train)
    train_parser.add_argument("model", choices=TRAINING_CONFIGS)
    add_path_args(train_parser, "prepared_dir")
    add_path_args(add_command("compare", _compare), "prepared_dir")
    workflow_parser = add_path_args(add_command("workflow", _workflow), "input_path")
    for subparser in preprocess_parser, workflow_parser:
        subparser.add_argument(
            "--infer-numbers",
            action="store_true",
            help="make a feature of every column of numbers",
        )
    add_path_args(add_command("score", _score), "model_path", "input_path")
    watch_parser = add_path_args(add_command("watch", _watch), "input_path")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up once and stop",
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_path_args(query_parser, "data_dir")
    return parser
