"""Run a corpus job with ``python -m demandlab.llm``."""

from demandlab import llm
from demandlab.cli import discover_jobs, main

if __name__ == "__main__":
    main(jobs=discover_jobs([llm]))
