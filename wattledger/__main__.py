"""CLI entry point for `python -m wattledger` and `spark-submit`."""

import sys

from wattledger.cli import main

sys.exit(main())
