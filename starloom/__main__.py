"""CLI entry point: ``python -m starloom`` or ``spark-submit starloom/__main__.py``."""

from starloom.cli import main

if __name__ == "__main__":
    main()
