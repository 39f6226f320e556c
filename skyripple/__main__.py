"""CLI entry point: run `python -m skyripple`, or pass this file to `spark-submit`."""

from skyripple.cli import main

main()
