"""End-to-end jobs: reconcile and publish from tables or landed files, backfill, and re-run reissued days."""
