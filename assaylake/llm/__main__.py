"""Entry point for running the corpus jobs with `python -m assaylake.llm`."""

import sys

from assaylake.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
