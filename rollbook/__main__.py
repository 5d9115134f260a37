"""Entry point for `python -m rollbook`."""

from rollbook.cli import main

raise SystemExit(main())
