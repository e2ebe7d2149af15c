"""CLI entry point. Run with ``python -m tieout`` or pass this file to ``spark-submit``."""

from tieout.cli import main

raise SystemExit(main())
