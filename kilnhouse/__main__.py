"""CLI entry point for `python -m kilnhouse` and `spark-submit kilnhouse/__main__.py`."""

from kilnhouse.cli import main

if __name__ == "__main__":
    main()
