"""Entry point for `python -m batchwright` and `spark-submit`."""

import sys

from batchwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
