"""CLI entry point. Run ``python -m orderhouse`` or pass this file to ``spark-submit``."""

import sys

from orderhouse.cli import main

sys.exit(main())
