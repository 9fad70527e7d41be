"""DataFrame-to-DataFrame operators: metrics, polls, merge, quality and reports."""
