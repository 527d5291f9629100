"""Entry point for `python -m scanroom` and `spark-submit`."""

from scanroom.cli import main

if __name__ == "__main__":
    main()
