"""CLI entry point for the corpus jobs: `python -m tarmac.llm JOB SOURCE [options]`."""

from tarmac.cli import main
from tarmac.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
