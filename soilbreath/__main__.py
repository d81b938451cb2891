"""CLI entry point for `python -m soilbreath` and spark-submit."""

import sys

from soilbreath.cli import main

if __name__ == "__main__":
    sys.exit(main())
