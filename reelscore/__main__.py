"""Entry point for `python -m reelscore` and spark-submit."""

from reelscore.cli import main

if __name__ == "__main__":
    main()
