"""Entry point for `python -m recallgap` and for `spark-submit`."""

from recallgap.cli import main

if __name__ == "__main__":
    main()
