"""CLI entry point for `python -m genoloom` and spark-submit."""

from genoloom.cli import main

if __name__ == "__main__":
    main()
