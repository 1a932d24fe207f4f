"""Entry point for ``python -m civitally``."""

import sys

from civitally.cli import main

sys.exit(main())
