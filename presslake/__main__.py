"""CLI entry point for ``python -m presslake`` and ``spark-submit``."""

from presslake.cli import main

if __name__ == "__main__":
    main()
