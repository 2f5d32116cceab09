"""Entry point for ``python -m paddock`` and ``spark-submit``."""

from paddock.cli import main

if __name__ == "__main__":
    main()
