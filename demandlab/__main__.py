"""Entry point for ``python -m demandlab`` and for ``spark-submit``."""

from demandlab.cli import main

if __name__ == "__main__":
    main()
