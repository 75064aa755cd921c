"""CLI entry point for `python -m costbook` and spark-submit."""

import sys

from costbook.cli import main

sys.exit(main())
