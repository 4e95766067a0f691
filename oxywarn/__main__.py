"""Entry point for ``python -m oxywarn`` and ``spark-submit``."""

from oxywarn.cli import main

if __name__ == "__main__":
    main()
