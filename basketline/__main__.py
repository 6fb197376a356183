"""Entry point for ``python -m basketline`` and ``spark-submit``."""

import sys

from basketline.cli import main

if __name__ == "__main__":
    sys.exit(main())
