"""Entry point for `python -m tarmac` and `spark-submit`."""

from tarmac.cli import main

if __name__ == "__main__":
    main()
