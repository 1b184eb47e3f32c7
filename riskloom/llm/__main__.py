"""Command line: ``python -m riskloom.llm list`` or ``python -m riskloom.llm JOB --data DIR``."""

from riskloom.__main__ import main
from riskloom.jobs import get_module_jobs
from riskloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
