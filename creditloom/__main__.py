"""Entry point for ``python -m creditloom`` and ``spark-submit``."""

import sys

from creditloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
