"""Entry point for `python -m rulewright.llm` and spark-submit."""

from rulewright.llm.cli import main

main()
