"""Entry point for ``python -m quarterbook``."""

from quarterbook.cli import main

if __name__ == "__main__":
    main()
