"""Entry point for ``python -m motelake`` and ``spark-submit``."""

import sys

from motelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
