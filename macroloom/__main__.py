"""CLI entry point for `python -m macroloom` or `spark-submit macroloom/__main__.py`."""

import sys

from macroloom.cli import main

sys.exit(main())
