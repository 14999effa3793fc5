"""Entry point for ``python -m garoa`` and ``spark-submit``."""

import sys

from garoa.cli import main

sys.exit(main())
