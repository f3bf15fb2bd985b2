"""Entry point for `python -m haulhouse` and spark-submit."""

from haulhouse.cli import main

if __name__ == "__main__":
    main()
