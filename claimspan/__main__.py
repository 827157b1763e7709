"""Entry point for ``python -m claimspan`` and ``spark-submit``."""

from claimspan.cli import main

if __name__ == "__main__":
    main()
