"""Entry point for ``python -m kopeck`` and ``spark-submit``."""

from kopeck.cli import main

if __name__ == "__main__":
    main()
