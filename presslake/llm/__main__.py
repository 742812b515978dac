"""CLI entry point for the corpus jobs: ``python -m presslake.llm JOB DATA_DIR [options]``."""

from presslake.cli import main
from presslake.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
