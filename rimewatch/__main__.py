"""Entry point for ``python -m rimewatch`` and ``spark-submit``."""

from rimewatch.cli import main

main()
