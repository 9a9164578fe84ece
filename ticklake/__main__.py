"""Entry point for `python -m ticklake` and for `spark-submit`."""

import sys

from ticklake.cli import main

sys.exit(main())
