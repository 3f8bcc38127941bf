"""Entry point for `python -m fieldtoll` and `spark-submit`."""

from fieldtoll.cli import main

main()
