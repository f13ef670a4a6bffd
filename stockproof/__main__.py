"""Entry point for ``python -m stockproof`` and ``spark-submit``."""

import sys

from stockproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
