"""Entry point for ``python -m odograph`` and ``spark-submit``."""

from odograph.cli import main

main()
