"""CLI entry point: ``python -m basketindex`` or ``spark-submit basketindex/__main__.py``."""

from basketindex.cli import main

main()
