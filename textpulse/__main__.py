"""Entry point for ``python -m textpulse`` and ``spark-submit``."""

from textpulse.cli import main

if __name__ == "__main__":
    main()
