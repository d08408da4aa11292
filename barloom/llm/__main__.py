"""Command-line entry point for the built-in corpus jobs: ``python -m barloom.llm JOB FOLDER [--output PATH]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barloom.catalog import get_package_queries
from barloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_package_queries("llm")
    parser = argparse.ArgumentParser(
        prog="barloom.llm", description="Run a corpus job on a folder of input tables."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("folder")
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](
        SparkSession.getActiveSession() or build_session(), args.folder
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
