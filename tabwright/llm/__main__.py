"""Run a text job from the command line: ``python -m tabwright.llm <job> <data_dir> [options]``."""

from tabwright.__main__ import main
from tabwright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
