"""Run a training-data job from the command line: `python -m paycohort.llm <job> <data folder> [options]`."""

from paycohort.__main__ import main
from paycohort.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
