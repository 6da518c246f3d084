"""Entry point for ``python -m spanline`` and ``spark-submit``."""

import sys

from spanline.cli import main

if __name__ == "__main__":
    sys.exit(main())
