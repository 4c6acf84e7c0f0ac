"""Run a corpus job: `python -m gaugeworks.llm JOB --data FOLDER`."""

from gaugeworks.llm.cli import main

if __name__ == "__main__":
    main()
