"""Entry point for ``python -m skytally`` and the script to hand to ``spark-submit``."""

from skytally.cli import main

if __name__ == "__main__":
    main()
