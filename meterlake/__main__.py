"""Entry point for `python -m meterlake`."""

from meterlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
