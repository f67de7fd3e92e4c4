"""CLI entry point for `python -m ordermill`."""

import sys

from ordermill.cli import main

sys.exit(main())
