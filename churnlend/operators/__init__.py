"""DataFrame-in, DataFrame-out operators of the bank's analytics and credit jobs."""
