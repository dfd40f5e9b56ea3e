"""Command-line interface for the corpus operators: ``python -m logwarden.llm <command> <source> <target>``."""

import argparse
from collections.abc import Sequence

from logwarden.llm import reports
from logwarden.llm.warc import convert_arc_to_warc
from logwarden.session import build_session

_CONVERT_COMMAND = "convert-arc"
_REPORTS = {
    "contamination": reports.benchmark_overlap,
    "quality": reports.quality_verdicts,
    "licenses": reports.document_licenses,
    "pack": reports.packing_plan,
    "pseudonymize": reports.pseudonymized_texts,
    "languages": reports.document_languages,
    "toxicity": reports.toxicity_scores,
    "near-duplicates": reports.near_duplicate_groups,
    "dedup-lines": reports.deduplicated_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator and save its result."""
    summaries = [f"{name}\n    {report.__doc__}" for name, report in _REPORTS.items()]
    parser = argparse.ArgumentParser(
        prog="python -m logwarden.llm",
        epilog="\n".join(
            [
                f"{_CONVERT_COMMAND}\n    Convert a folder of ARC files to WARC.",
                *summaries,
            ]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "command",
        choices=[_CONVERT_COMMAND, *_REPORTS],
        metavar="command",
        help="one of those below",
    )
    parser.add_argument(
        "source", help="corpus folder of Parquet tables, or folder of ARC files"
    )
    parser.add_argument("target", help="new folder for the result")
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == _CONVERT_COMMAND:
        report = convert_arc_to_warc(spark, args.source, args.target)
        report.selectExpr(
            "sum(n_records)", "sum(n_revisits)", "sum(n_skipped_bytes)", "count(damage)"
        ).show()
    else:
        _REPORTS[args.command](spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
