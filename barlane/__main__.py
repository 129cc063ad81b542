"""Entry point for `python -m barlane` and spark-submit."""

from barlane.cli import main

if __name__ == "__main__":
    main()
