"""Entry point for ``python -m epipanel`` and ``spark-submit``."""

from epipanel.cli import main

main()
