"""CLI entry point for `python -m ratingscope` and `spark-submit`."""

from ratingscope.cli import main

raise SystemExit(main())
