"""Command-line interface for the text jobs: ``python -m playrank.llm JOB --input FOLDER --result FOLDER``."""

from playrank.cli import main
from playrank.llm.jobs import JOBS

main(jobs=JOBS)
