"""CLI entry point for `python -m feedweir` and `spark-submit`."""

from feedweir.cli import main

if __name__ == "__main__":
    main()
