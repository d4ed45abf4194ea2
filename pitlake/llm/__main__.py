"""Run one corpus query by name, and write its rows to a new Parquet folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pitlake.llm import queries
from pitlake.session import build_session

QUERIES = (
    queries.ring_shards,
    queries.secret_spans,
    queries.lattice_duplicates,
    queries.bpe_round_trip,
    queries.repeated_passages,
    queries.line_quality,
    queries.quality_scores,
    queries.pareto_mix,
    queries.personal_data_spans,
    queries.simhash_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="pitlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--tables", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument("--output", required=True, help="new Parquet folder")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(f"pitlake {args.name}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
