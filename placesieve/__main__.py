"""Entry point for ``python -m placesieve`` and for ``spark-submit``."""

from placesieve.cli import main

if __name__ == "__main__":
    main()
