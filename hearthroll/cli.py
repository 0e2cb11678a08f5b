"""Run the library's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from hearthroll.catalog import get_all_jobs, get_job_options
from hearthroll.errors import SourceChangedError, LoadError, DataQualityError
from hearthroll.operators.ranking import LARGEST_HOUSES_LIMIT
from hearthroll.plans.releases.refresh import refresh_release, refresh_unpacked
from hearthroll.session import build_session
from hearthroll.settings import REPORTING_YEAR_SETTING
from hearthroll.sinks.database import (
    BATCH_ROWS,
    CONNECTIONS,
    STANDARD_TYPES,
    DatabaseTable,
    credentials,
)
from hearthroll.sources.files import (
    build_single_archive_manifest,
    read_archives,
    read_unpacked_lines,
    scan_csv,
    write_utf8_csv,
)
from hearthroll.sources.tables import ARCHIVES, MANIFEST, read_table
from hearthroll.storage.versions import publish

log = logging.getLogger("hearthroll")

# Read the password from the environment because command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "HEARTHROLL_JDBC_PASSWORD"

_OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.master,
        {REPORTING_YEAR_SETTING: arguments.year, **dict(arguments.conf)},
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_fn in get_all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job_fn).splitlines()[0]}")


def _describe_job(arguments: argparse.Namespace) -> None:
    job_fn = get_all_jobs()[arguments.job]
    print(inspect.getdoc(job_fn))
    for name, default in get_job_options(job_fn).items():
        print(f"  --set {name}={'' if default is None else default}")


def _parse_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    """Parse the job's command-line options, converting each to the type of its default value."""
    defaults = get_job_options(get_all_jobs()[arguments.job])
    implicit_options = {
        "output_dir": arguments.output,
        "password": os.getenv(PASSWORD_ENV_VAR),
    }
    options = {
        name: value for name, value in implicit_options.items() if name in defaults
    }
    for name, raw_value in arguments.set:
        if name not in defaults:
            raise SystemExit(
                f"{arguments.job} has no option {name}; it has: {', '.join(defaults) or 'none'}"
            )
        options[name] = _OPTION_PARSERS.get(type(defaults[name]), str)(raw_value)
    return options


def _run(arguments: argparse.Namespace) -> None:
    options = _parse_job_options(arguments)
    result_df = get_all_jobs()[arguments.job](
        _create_session(arguments), arguments.data_dir, **options
    )
    if arguments.output:
        result_df = publish(result_df, f"{arguments.output}/result")
    result_df.show(LARGEST_HOUSES_LIMIT, truncate=40)


def _resolve_refresh_targets(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[date, str, str, DatabaseTable | None]:
    """Return the release date, output directory, serving table and optional JDBC table for a refresh command."""
    jdbc_table = DatabaseTable(
        spark,
        arguments.jdbc_url,
        arguments.table,
        properties={
            **dict(arguments.jdbc_property),
            **credentials(arguments.jdbc_user, os.getenv(PASSWORD_ENV_VAR)),
        },
        column_types={**STANDARD_TYPES, **dict(arguments.jdbc_type)},
        table_options=arguments.jdbc_table_options,
        connections=arguments.jdbc_connections,
        batch_rows=arguments.jdbc_batch_rows,
    )
    return (
        arguments.release,
        arguments.output,
        arguments.table,
        jdbc_table if arguments.jdbc_url else None,
    )


def _refresh(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    archives_df, manifest_df = (
        read_table(spark, arguments.data_dir, table) for table in (ARCHIVES, MANIFEST)
    )
    refresh_release(
        archives_df, manifest_df, *_resolve_refresh_targets(spark, arguments)
    ).show(LARGEST_HOUSES_LIMIT, truncate=False)


def _refresh_zip(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    archive_df = read_archives(spark, arguments.path)
    manifest_df = build_single_archive_manifest(
        archive_df, arguments.release, arguments.member, arguments.md5, arguments.rows
    )
    refresh_release(
        archive_df, manifest_df, *_resolve_refresh_targets(spark, arguments)
    ).show(LARGEST_HOUSES_LIMIT, truncate=False)


def _refresh_csv(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    file_name = arguments.path.rpartition("/")[2]
    lines_df = read_unpacked_lines(spark, arguments.path, arguments.encoding)
    refresh_unpacked(
        lines_df, file_name, arguments.rows, *_resolve_refresh_targets(spark, arguments)
    ).show(LARGEST_HOUSES_LIMIT, truncate=False)


def _convert_to_utf8(arguments: argparse.Namespace) -> None:
    line_separator = "\r" if arguments.cr else "\n"
    write_utf8_csv(
        scan_csv(
            _create_session(arguments),
            arguments.path,
            arguments.encoding,
            line_separator,
        ),
        arguments.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    session_parser.add_argument(
        "--year",
        default="current",
        help="latest possible year built; by default the current one",
    )
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    session_parser.add_argument(
        "--conf", **key_value_kwargs, help="a Spark or library setting"
    )
    target_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    target_parser.add_argument(
        "--output",
        required=True,
        help="folder for the table's files and the JSON results",
    )
    target_parser.add_argument(
        "--table", default="houses", help="serving table, as name or database.name"
    )
    target_parser.add_argument(
        "--jdbc-url",
        help="first load the table of that name in this database, and query it",
    )
    target_parser.add_argument(
        "--jdbc-user",
        help=f"the database user; the password is read from {PASSWORD_ENV_VAR}",
    )
    target_parser.add_argument(
        "--jdbc-property",
        **key_value_kwargs,
        help="another property of the connections",
    )
    target_parser.add_argument(
        "--jdbc-connections", type=int, default=CONNECTIONS, help="parallel connections"
    )
    target_parser.add_argument(
        "--jdbc-batch-rows",
        type=int,
        default=BATCH_ROWS,
        help="rows per batch of inserts",
    )
    target_parser.add_argument(
        "--jdbc-type",
        **key_value_kwargs,
        help="the database's name for a type, such as string=TEXT",
    )
    target_parser.add_argument(
        "--jdbc-table-options",
        default="",
        help="the end of its CREATE TABLE, such as a sort key",
    )

    parser = argparse.ArgumentParser(prog="hearthroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and which options it has"
    )
    describe_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    describe_parser.set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="folder for the job's outputs and its whole result"
    )
    run_parser.add_argument(
        "--set",
        **key_value_kwargs,
        help="an option of the job; see the describe command",
    )
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[target_parser],
        help="publish one release from a folder of tables",
    )
    refresh_parser.add_argument("data_dir")
    refresh_parser.add_argument(
        "release", type=date.fromisoformat, help="the release's date"
    )
    refresh_parser.set_defaults(command=_refresh)

    single_file_parser = argparse.ArgumentParser(
        add_help=False, parents=[target_parser]
    )
    single_file_parser.add_argument("path")
    single_file_parser.add_argument(
        "--rows", required=True, type=int, help="the announced number of records"
    )
    single_file_parser.add_argument(
        "--release",
        type=date.fromisoformat,
        default=date.today(),
        help="the release's date",
    )

    zip_parser = subparsers.add_parser(
        "refresh-zip",
        parents=[single_file_parser],
        help="publish a release that is one ZIP file",
    )
    zip_parser.add_argument(
        "--member", required=True, help="path of the register file in the ZIP"
    )
    zip_parser.add_argument("--md5", required=True, help="the ZIP's announced digest")
    zip_parser.set_defaults(command=_refresh_zip)

    csv_parser = subparsers.add_parser(
        "refresh-csv",
        parents=[single_file_parser],
        help="publish a release that is one CSV file",
    )
    csv_parser.set_defaults(command=_refresh_csv)

    utf8_parser = subparsers.add_parser(
        "to-utf8",
        parents=[session_parser],
        help="check UTF-16 CSV files and rewrite them in UTF-8",
    )
    utf8_parser.add_argument("path", help="a file, folder or glob")
    utf8_parser.add_argument("--output", required=True, help="folder for the copy")
    utf8_parser.add_argument(
        "--cr", action="store_true", help="the lines end with CR alone"
    )
    utf8_parser.set_defaults(command=_convert_to_utf8)
    for subparser in (csv_parser, utf8_parser):
        subparser.add_argument(
            "--encoding", choices=["UTF-16LE", "UTF-16BE"], default="UTF-16LE"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 on a data quality failure, a changed source or an incomplete load."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (DataQualityError, SourceChangedError, LoadError) as error:
        log.error("%s", error)
        return 1
    return 0
