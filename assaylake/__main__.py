"""CLI entry point for `python -m assaylake` and `spark-submit assaylake/__main__.py`."""

import sys

from assaylake.cli import main

sys.exit(main())
