"""Run a corpus job from the command line: ``python -m tillhouse.llm JOB DATA_DIR [--save FOLDER] [options]``."""

from tillhouse.__main__ import main
from tillhouse.jobs import discover_jobs

JOBS = discover_jobs(["llm.jobs"])

if __name__ == "__main__":
    main(jobs=JOBS)
