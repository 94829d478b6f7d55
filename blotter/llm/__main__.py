from blotter.cli import main
from blotter.llm.jobs import JOBS

main(jobs=JOBS)
