"""CLI entry point for ``python -m martloom`` and ``spark-submit``."""

from martloom.cli import main

if __name__ == "__main__":
    main()
