"""CLI entry point for ``python -m stationlake`` and ``spark-submit``."""

from stationlake.cli import main

main()
