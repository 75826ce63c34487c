"""Run a job from the command line: ``python -m tillhouse JOB DATA_DIR [--out FOLDER] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from tillhouse.jobs import all_jobs, source_jobs
from tillhouse.session import build_session

# Maps a job parameter's type annotation to its argparse settings.
OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}

INPUT_HELP = {
    "data_dir": "the folder that holds the input tables",
    "source": "the file or export to read",
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job and show the start of its result."
    )
    parser.add_argument(
        "--spark-log-level",
        default="ERROR",
        help="how much Spark itself logs (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs() | source_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _, input_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(
            input_parameter.name, help=INPUT_HELP[input_parameter.name]
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        for parameter in parameters:
            option_kwargs = OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, num_rows, save_path, log_level = (
        options.pop(name) for name in ("job", "show", "save", "spark_log_level")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(log_level)
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=40)


if __name__ == "__main__":
    main()
