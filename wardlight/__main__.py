"""Command-line interface. Run `python -m wardlight --help` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs.analytics_views import describe_views, publish_views
from wardlight.jobs.dashboard import refresh_dashboard
from wardlight.jobs.reporting import RowLevelDataInPublicFolder, run_reporting
from wardlight.jobs.warehouse import load_warehouse
from wardlight.results import available_results
from wardlight.session import build_session
from wardlight.sources.folders import escape_glob
from wardlight.sources.schemas import InputError


def _load_and_publish(
    spark: SparkSession, raw_dir: str, warehouse_dir: str
) -> DataFrame:
    load_warehouse(spark, raw_dir, warehouse_dir)
    publish_views(spark)
    return describe_views(spark)


def _write_result(
    spark: SparkSession, result: str, data_dir: str, result_dir: str
) -> DataFrame:
    available_results()[result](spark, data_dir).write.parquet(result_dir)
    return spark.read.parquet(escape_glob(result_dir)).selectExpr(
        "count(*) AS rows_written"
    )


COMMANDS = {
    "report": (
        run_reporting,
        ("raw_dir", "public_dir", "private_dir"),
        "publish the reports of a raw CSV folder",
    ),
    "warehouse": (
        _load_and_publish,
        ("raw_dir", "warehouse_dir"),
        "load a raw CSV folder and publish the SQL views",
    ),
    "dashboard": (
        refresh_dashboard,
        ("public_dir", "private_dir", "dashboard_dir"),
        "refresh the dashboard datasets",
    ),
    "run": (
        _write_result,
        ("result", "data_dir", "result_dir"),
        "write any one result to a new Parquet folder",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its output. Return 1 if the job rejects its input, otherwise 0."""
    results = available_results()
    parser = argparse.ArgumentParser(prog="wardlight")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the results that can be run")
    for name, (_, parameters, help_text) in COMMANDS.items():
        command = subparsers.add_parser(name, help=help_text)
        for parameter in parameters:
            command.add_argument(
                parameter,
                metavar=parameter,
                choices=results if parameter == "result" else None,
            )
    args = vars(parser.parse_args(argv))

    if (command := args.pop("command")) == "list":
        for name, result in sorted(results.items()):
            print(f"{name}: {inspect.getdoc(result).splitlines()[0]}")
        return 0
    job, _, _ = COMMANDS[command]
    try:
        job(build_session(), **args).show(100, truncate=80)
    except (InputError, RowLevelDataInPublicFolder) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    logging.basicConfig()
    logging.getLogger("wardlight").setLevel(logging.INFO)
    sys.exit(main())
