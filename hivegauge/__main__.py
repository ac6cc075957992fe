"""Entry point for ``python -m hivegauge`` and ``spark-submit``."""

import sys

from hivegauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
