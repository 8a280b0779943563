"""CLI entry point for ``python -m tripline`` or ``spark-submit``."""

from tripline.cli import main

if __name__ == "__main__":
    main()
