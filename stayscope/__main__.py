"""The entry point for ``python -m stayscope`` and for spark-submit."""

from stayscope.cli import main

if __name__ == "__main__":
    main()
