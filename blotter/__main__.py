"""Entry point for `python -m blotter` and for `spark-submit`."""

from blotter.cli import main

if __name__ == "__main__":
    main()
