"""``python -m racelens``, or ``spark-submit racelens/__main__.py``: see :mod:`racelens.cli`."""

import sys

from racelens.cli import main

sys.exit(main())
