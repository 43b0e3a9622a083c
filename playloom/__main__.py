"""CLI entry point for `python -m playloom` and spark-submit."""

from playloom.cli import main

if __name__ == "__main__":
    main()
