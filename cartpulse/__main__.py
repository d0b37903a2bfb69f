"""CLI entry point: `python -m cartpulse` or `spark-submit cartpulse/__main__.py`."""

from cartpulse.cli import main

main()
