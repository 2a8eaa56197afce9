"""Entry point for ``python -m barflow.llm``, which runs the corpus jobs."""

from barflow import cli
from barflow.llm import jobs
from barflow.plans import catalog

if __name__ == "__main__":
    cli.main(offered=catalog.discover_jobs([jobs]))
