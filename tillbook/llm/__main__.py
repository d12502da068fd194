"""Command-line entry point for the corpus jobs: `python -m tillbook.llm JOB`."""

from tillbook.cli import main
from tillbook.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
