"""Entry point for ``python -m tallyrisk`` and ``spark-submit``."""

import sys

from tallyrisk.cli import main

sys.exit(main())
