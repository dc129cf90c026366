"""``python -m shelfpulse.llm`` runs the corpus jobs from the command line."""

from shelfpulse.cli import main
from shelfpulse.jobs import discover_jobs
from shelfpulse.llm import queries

main(jobs=discover_jobs(queries))
