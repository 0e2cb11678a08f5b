"""Run a corpus query on a directory of tables and publish the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from hearthroll.llm import queries
from hearthroll.session import build_session
from hearthroll.storage.versions import publish

QUERIES = (
    queries.token_counts,
    queries.url_verdicts,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.sampled_segmentations,
    queries.benchmark_contamination,
    queries.token_files,
    queries.nearest_embeddings,
    queries.near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m hearthroll.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result, and for any token files",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default the one that spark-submit chose"
        )
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)

    options = (
        {"output_dir": f"{arguments.output}/tokens"}
        if arguments.query is queries.token_files
        else {}
    )
    result_df = arguments.query(
        build_session(arguments.master), arguments.data_dir, **options
    )
    publish(result_df, f"{arguments.output}/result").show(truncate=40)


if __name__ == "__main__":
    main()
