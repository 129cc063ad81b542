"""Command-line entry point for running predefined corpus plans."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from barlane.llm import plans
from barlane.session import cluster_session, local_session

_PLANS = (
    plans.quality_verdicts,
    plans.near_duplicate_documents,
    plans.near_duplicate_vectors,
    plans.repeated_passages,
    plans.personal_data_spans,
    plans.licence_matches,
    plans.archived_pages,
    plans.token_round_trip,
    plans.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected plan."""
    parser = ArgumentParser(
        prog="barlane.llm", description="Prepare a corpus for training."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in _PLANS:
        subparser = subparsers.add_parser(plan.__name__, help=plan.__doc__)
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--output", help="new folder for the result; default: show some rows"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = local_session(args.local) if args.local else cluster_session()
    result = args.plan(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
