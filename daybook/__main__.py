"""Entry point for `spark-submit` and `python -m daybook`."""

from daybook.cli import main

main()
