"""CLI entry point for ``python -m shelfpulse`` and ``spark-submit``."""

from shelfpulse.cli import main

main()
