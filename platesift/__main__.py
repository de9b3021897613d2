"""Entry point for ``python -m platesift`` and ``spark-submit``."""

from platesift.cli import main

if __name__ == "__main__":
    main()
