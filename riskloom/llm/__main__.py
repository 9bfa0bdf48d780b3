"""CLI entry point for the corpus jobs: `python -m riskloom.llm <job> <data_dir> <output_dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.llm import queries
from riskloom.session import build_session
from riskloom.sources.stored import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active session (or a new one), write the result under the job's name and show a preview."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="riskloom.llm", description="Prepare a text corpus on Apache Spark."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="a folder of input tables")
    parser.add_argument("output_dir", help="where the results go")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    job = jobs[args.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data_dir, args.output_dir)
        if takes_output_dir
        else job(spark, args.data_dir)
    )
    StoredTable(spark, f"{args.output_dir}/results/{args.job}").replace(
        result_df
    ).show()


if __name__ == "__main__":
    main()
