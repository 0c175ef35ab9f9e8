"""CLI entry point for ``python -m loanmart`` and ``spark-submit``."""

from loanmart.cli import main

if __name__ == "__main__":
    main()
