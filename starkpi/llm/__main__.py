"""Run one corpus job from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starkpi.llm import jobs
from starkpi.operators.materialize import scratch_tables
from starkpi.registry import get_module_jobs
from starkpi.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starkpi.llm", description="Prepare text for training."
    )
    parser.add_argument("job", choices=get_module_jobs(jobs))
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the tables are"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not the screen",
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"starkpi {arguments.job}")
    with scratch_tables():
        result_df = get_module_jobs(jobs)[arguments.job](spark, arguments.data)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
