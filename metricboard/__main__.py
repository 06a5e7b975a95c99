"""Entry point for ``python -m metricboard`` and spark-submit."""

import sys

from metricboard.cli import main

sys.exit(main())
