"""Entry point for `python -m quaywatch` and for spark-submit."""

import sys

from quaywatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
