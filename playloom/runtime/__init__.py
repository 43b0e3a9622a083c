"""Runtime utilities for all jobs: shared storage, scratch tables and concurrent Spark actions."""
