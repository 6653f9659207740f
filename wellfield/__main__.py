"""Entry point for ``python -m wellfield`` and ``spark-submit``."""

import sys

from wellfield.cli import main

if __name__ == "__main__":
    sys.exit(main())
