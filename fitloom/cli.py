"""The ``fitloom`` command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fitloom.catalog import CATALOG
from fitloom.plans.any_table import classify_job, profile_job
from fitloom.runner import UsageError, job_settings, run_job
from fitloom.session import build_session
from fitloom.sources.delimited import read_with_inferred_types
from fitloom.sources.raw_files import RAW_FORMATS, read_raw
from fitloom.sources.tables import exists, table_path


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitloom",
        description="Profile, clean, model and evaluate tables on Spark.",
    )
    commands = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder for everything that is stored"
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="also print the first N rows of each table",
    )

    commands.add_parser(
        "list", help="describe the jobs and their settings"
    ).set_defaults(command=_list_command)

    run = commands.add_parser("run", parents=[output_parser], help="run one job")
    run.add_argument("job", choices=CATALOG, metavar="JOB", help="a name from 'list'")
    run.add_argument(
        "--data", help="folder of the input tables, each called NAME.parquet"
    )
    key_value_opts = {"type": _parse_key_value, "action": "append", "default": []}
    run.add_argument(
        "--raw",
        **key_value_opts,
        metavar="TABLE=PATH",
        help="read a table from its text files",
    )
    run.add_argument(
        "--set",
        **key_value_opts,
        metavar="NAME=VALUE",
        help="change one of the job's settings",
    )
    run.set_defaults(command=_run_command)

    ingest = commands.add_parser(
        "ingest",
        parents=[output_parser],
        help="store delivered text files as a new input table",
    )
    ingest.add_argument(
        "table", choices=RAW_FORMATS, metavar="TABLE", help=", ".join(RAW_FORMATS)
    )
    ingest.add_argument("path", metavar="PATH", help="a text file or a folder of them")
    ingest.set_defaults(command=_ingest_command)

    column_opts = {"nargs": "+", "default": [], "metavar": "COLUMN"}
    table_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    table_parser.add_argument(
        "path",
        metavar="PATH",
        help="a file or a folder of them; Parquet unless --delimiter is set",
    )
    table_parser.add_argument(
        "--delimiter", help="read delimited text, with empty and NA fields as missing"
    )
    table_parser.add_argument(
        "--columns",
        **column_opts,
        help="the names of the fields, if the text has no header",
    )
    table_parser.add_argument(
        "--unquoted",
        action="store_true",
        help="take quotes in the text as ordinary characters",
    )

    profile = commands.add_parser(
        "profile", parents=[table_parser], help="summarise any table"
    )
    profile.add_argument(
        "--categories", **column_opts, help="also count the values of these columns"
    )
    profile.set_defaults(command=_profile_command)

    classify = commands.add_parser(
        "classify",
        parents=[table_parser],
        help="fit and test a classifier on any table",
    )
    classify.add_argument(
        "--key", required=True, help="a column that identifies the rows"
    )
    classify.add_argument("--label", required=True, help="the column to predict")
    classify.add_argument("--numeric", **column_opts, help="features that are numbers")
    classify.add_argument(
        "--categorical", **column_opts, help="features that are categories"
    )
    classify.add_argument(
        "--solver",
        choices=["newton", "lbfgs"],
        default="newton",
        help="lbfgs for many categories",
    )
    classify.set_defaults(command=_classify_command)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not (key and value):
        raise argparse.ArgumentTypeError(
            f"expected a name, '=' and a value, not {text!r}"
        )
    return key, value


def _list_command(_: argparse.Namespace) -> None:
    for name, job in CATALOG.items():
        print(
            name,
            *(
                f"[{setting}={default}]"
                for setting, default in job_settings(name).items()
            ),
        )
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _run_command(args: argparse.Namespace) -> None:
    spark = build_session(f"fitloom {args.job}")
    job_kwargs = {
        "data_dir": args.data,
        "raw_files": dict(args.raw),
        "settings": dict(args.set),
    }
    _print_outputs(run_job(spark, args.job, args.output, **job_kwargs), args.show)


def _ingest_command(args: argparse.Namespace) -> None:
    spark = build_session("fitloom ingest")
    target_path = table_path(args.output, args.table)
    if exists(spark, target_path):
        raise UsageError(f"there is already a table at {target_path}")
    read_raw(spark, args.table, args.path).write.parquet(target_path)
    _print_outputs({args.table: spark.read.parquet(target_path)}, args.show)


def _read_input_table(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    if args.delimiter is None:
        return spark.read.parquet(args.path)
    read_opts = {
        "separator": args.delimiter,
        "names": args.columns,
        "is_quoted": not args.unquoted,
    }
    return read_with_inferred_types(spark, args.path, **read_opts)


def _profile_command(args: argparse.Namespace) -> None:
    _print_outputs(
        profile_job(_read_input_table(args), args.categories).publish(args.output),
        args.show,
    )


def _classify_command(args: argparse.Namespace) -> None:
    job_kwargs = {
        "numeric": args.numeric,
        "categorical": args.categorical,
        "solver": args.solver,
    }
    result = classify_job(
        _read_input_table(args), args.key, args.label, args.output, **job_kwargs
    )
    _print_outputs(result.publish(args.output), args.show)


def _print_outputs(outputs: Mapping[str, DataFrame], n_rows: int) -> None:
    for name, df in outputs.items():
        print(f"stored {name}")
        if n_rows:
            df.show(n_rows)
