"""Entry point for ``python -m cabstand``; can also be passed to ``spark-submit``."""

import sys

from cabstand.cli import main

if __name__ == "__main__":
    sys.exit(main())
