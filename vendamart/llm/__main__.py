"""CLI entry point: `python -m vendamart.llm <report> <data folder> <output folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from vendamart.llm import queries
from vendamart.runtime import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.exact_copies,
        queries.document_quality,
        queries.near_copies,
        queries.source_mix,
        queries.document_toxicity,
        queries.repeated_passages,
        queries.repeated_bytes,
        queries.leaked_secrets,
        queries.personal_data,
        queries.token_round_trip,
        queries.formatted_chats,
        queries.shared_openings,
        queries.conversation_repairs,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report over the whole corpus and write it as Parquet."""
    parser = argparse.ArgumentParser(prog="vendamart.llm", description=main.__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "data", help="folder with the Parquet tables that the report reads"
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    REPORTS[args.report](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
