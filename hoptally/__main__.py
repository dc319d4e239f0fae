"""CLI entry point for `python -m hoptally` and `spark-submit hoptally/__main__.py`."""

from hoptally.cli import main

main()
