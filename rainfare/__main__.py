"""CLI entry point: run ``python -m rainfare``, or pass this file to ``spark-submit``."""

import sys

from rainfare.cli import main

if __name__ == "__main__":
    sys.exit(main())
