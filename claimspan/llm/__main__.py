"""Entry point for ``python -m claimspan.llm``, which exposes the corpus jobs as subcommands."""

from claimspan.cli import main
from claimspan.llm import queries, saved_jobs

if __name__ == "__main__":
    main(commands={job.__name__: job for job in queries.JOBS + saved_jobs.JOBS})
