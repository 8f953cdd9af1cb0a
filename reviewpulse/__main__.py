"""Entry point for ``python -m reviewpulse``; can also be passed to ``spark-submit``."""

from reviewpulse.cli import main

if __name__ == "__main__":
    main()
