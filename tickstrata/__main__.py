"""Entry point for ``python -m tickstrata``."""

import sys

from tickstrata.cli import main

sys.exit(main())
