"""Run a corpus job from the command line: ``python -m casewright.llm JOB DATA_DIR``."""

from casewright.__main__ import main
from casewright.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
