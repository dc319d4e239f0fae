"""Order jobs: CSV ingestion, filtered exports, and reports on the order table."""
