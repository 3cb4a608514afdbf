"""DataFrame building blocks shared by the jobs: filters, windows, aggregates, checks and storage."""
