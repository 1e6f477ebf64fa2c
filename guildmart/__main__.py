"""CLI entry point for ``python -m guildmart`` and ``spark-submit``."""

from guildmart.cli import main

if __name__ == "__main__":
    main()
