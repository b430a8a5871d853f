"""Entry point for ``python -m tillproof`` and spark-submit."""

import sys

from tillproof.cli import main

sys.exit(main())
