"""Entry point for ``python -m scoreloom`` and ``spark-submit``."""

import sys

from scoreloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
