"""Command-line interface: `python -m ticklake COMMAND`."""

import logging
from collections.abc import Sequence

from ticklake.cli.parser import build_parser
from ticklake.session import build_session
from ticklake.storage.days import TABLE_FORMATS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    spark = build_session(
        f"ticklake {args.run.__name__}", TABLE_FORMATS[args.format].SETTINGS
    )
    return args.run(spark, args) or 0
