"""Entry point for `python -m batchwright.llm` and `spark-submit`."""

import sys

from batchwright.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
