"""CLI entry point for `python -m creditmill` and `spark-submit`."""

from creditmill.cli import main

if __name__ == "__main__":
    main()
