from goalcast.cli import main
from goalcast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="goalcast.llm")
