"""CLI entry point for ``python -m courselake`` and ``spark-submit``."""

from courselake.cli import main

if __name__ == "__main__":
    main()
