"""Entry point for ``python -m demandcycles`` and for ``spark-submit``."""

from demandcycles.cli import main

if __name__ == "__main__":
    main()
