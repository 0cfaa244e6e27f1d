"""CLI entry point for ``python -m geospend``."""

from geospend.cli import main

if __name__ == "__main__":
    main()
