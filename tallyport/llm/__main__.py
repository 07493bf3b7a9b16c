"""Run a predefined job: ``python -m tallyport.llm <name> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.llm import queries
from tallyport.queries import get_module_queries
from tallyport.sources.scratch import scratch_scope


def main(
    argv: Sequence[str] | None = None,
    job: Callable[[SparkSession, str], DataFrame] | None = None,
) -> None:
    """Run ``job``, or the job named in the arguments, and write the result as Parquet."""
    jobs_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(description=job.__doc__ if job else __doc__)
    if job is None:
        parser.add_argument("name", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder of the <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("tallyport").config(
        "spark.ui.enabled", False
    )
    spark = builder.getOrCreate()
    with scratch_scope(spark):
        (job or jobs_by_name[args.name])(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
