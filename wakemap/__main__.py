"""Entry point of ``python -m wakemap``."""

from wakemap.cli import main

if __name__ == "__main__":
    main()
