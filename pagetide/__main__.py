"""CLI entry point for `python -m pagetide` and `spark-submit`."""

import sys

from pagetide.cli import main

sys.exit(main())
