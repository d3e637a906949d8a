"""Entry point for ``python -m barflow`` and ``spark-submit``."""

from barflow.cli import main

main()
