"""Entry point for `python -m rulewright` and spark-submit."""

import sys

from rulewright.cli import main

sys.exit(main())
