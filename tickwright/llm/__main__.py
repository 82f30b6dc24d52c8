"""CLI entry point for the corpus jobs: `python -m tickwright.llm JOB --input FOLDER [options]`."""

from tickwright.catalog import discover_jobs
from tickwright.cli import main
from tickwright.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
