"""Entry point for ``python -m farelane`` and spark-submit."""

import sys

from farelane.cli import main

if __name__ == "__main__":
    sys.exit(main())
