"""DataFrame-to-DataFrame building blocks of the lookup and mirroring jobs."""
