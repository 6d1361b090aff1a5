"""``python -m spendstar``: see :mod:`spendstar.cli`."""

import sys

from spendstar.cli import main

sys.exit(main())
