"""CLI entry point for ``python -m gazeframe`` and ``spark-submit``."""

from gazeframe.cli import main

if __name__ == "__main__":
    main()
