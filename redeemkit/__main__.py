"""``python -m redeemkit JOB TABLES_DIR [--output PATH]``."""

import sys

from redeemkit.cli import main

sys.exit(main())
