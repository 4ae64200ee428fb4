"""Entry point for ``python -m doorgrid`` and ``spark-submit``."""

from doorgrid.cli import main

if __name__ == "__main__":
    main()
