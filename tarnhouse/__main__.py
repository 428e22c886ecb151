"""CLI entry point for ``python -m tarnhouse`` and ``spark-submit``."""

import sys

from tarnhouse.cli import main

sys.exit(main())
