"""Entry point for ``python -m epipanel.llm`` and ``spark-submit``."""

from epipanel.llm.cli import main

main()
