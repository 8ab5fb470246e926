"""Entry point for ``python -m lakeseal`` and for ``spark-submit``."""

import sys

from lakeseal.cli import main

if __name__ == "__main__":
    sys.exit(main())
