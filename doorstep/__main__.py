"""CLI entry point for `python -m doorstep` and `spark-submit`."""

import sys

from doorstep.cli import main

sys.exit(main())
