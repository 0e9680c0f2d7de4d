"""Entry point for ``python -m skilltide`` and ``spark-submit``."""

from skilltide.cli import main

if __name__ == "__main__":
    main()
