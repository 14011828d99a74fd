"""``python -m budgetlens``: the command line of :mod:`budgetlens.cli`."""

import sys

from budgetlens.cli import main

sys.exit(main())
