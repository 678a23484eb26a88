"""CLI entry point for `python -m ringlift` and `spark-submit ringlift/__main__.py`."""

from ringlift.cli import main

if __name__ == "__main__":
    main()
