"""CLI entry point: ``python -m starcast.llm JOB FOLDER [options]``. Run without arguments to list the corpus jobs."""

from starcast.__main__ import main
from starcast.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
