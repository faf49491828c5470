"""Entry point for ``python -m epilake`` and for ``spark-submit``."""

from epilake.cli import main

if __name__ == "__main__":
    main()
