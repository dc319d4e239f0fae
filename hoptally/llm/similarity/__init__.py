"""Near-duplicate detection at the document level (`jaccard`) and passage level (`passages`)."""
