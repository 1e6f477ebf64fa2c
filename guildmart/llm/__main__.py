"""CLI entry point for the corpus jobs: ``python -m guildmart.llm <job> --data <location> --save <folder>``."""

from guildmart.catalog import discover_jobs
from guildmart.cli import main
from guildmart.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs).values())
