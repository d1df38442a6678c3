"""DataFrame-to-DataFrame steps of the outage-risk jobs."""
