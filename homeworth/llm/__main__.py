"""Command-line interface: ``python -m homeworth.llm REPORT --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse

from homeworth.llm import reports
from homeworth.session import build_session
from homeworth.sources.scratch import clear_scratch
from homeworth.sources.versioned import publish_table


def main() -> None:
    parser = argparse.ArgumentParser(
        "python -m homeworth.llm", description=reports.__doc__
    )
    parser.add_argument("report", choices=reports.__all__)
    parser.add_argument("--input", required=True, metavar="FOLDER")
    parser.add_argument("--output", required=True, metavar="FOLDER")
    args, spark = parser.parse_args(), build_session()
    try:
        publish_table(
            getattr(reports, args.report)(spark, args.input),
            f"{args.output}/{args.report}",
        ).show(10)
    finally:
        clear_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
