"""Entry point for `python -m loglathe` and `spark-submit loglathe/__main__.py`."""

import sys

from loglathe.cli import main

if __name__ == "__main__":
    sys.exit(main())
