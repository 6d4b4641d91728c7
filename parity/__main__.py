"""``python -m parity``: see :mod:`parity.cli`."""

import sys

from parity.cli import main

sys.exit(main())
