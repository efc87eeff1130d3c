"""DataFrame-to-DataFrame steps of the set-up, training and scoring jobs."""
