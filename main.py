"""Entry point for ``spark-submit``; see ``quarterbook.cli``."""

from quarterbook.cli import main

if __name__ == "__main__":
    main()
