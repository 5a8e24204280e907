"""Entry point for ``python -m quarterwatt`` and ``spark-submit``."""

from quarterwatt.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
