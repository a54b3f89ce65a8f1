"""Entry point for ``python -m flowsieve``."""

import sys

from flowsieve.cli import main

sys.exit(main())
