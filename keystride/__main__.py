"""Entry point for ``python -m keystride`` and ``spark-submit``."""

import sys

from keystride.cli import main

if __name__ == "__main__":
    sys.exit(main())
