"""DataFrame-to-DataFrame operators of the warehouse: transforms, analytics, checks."""
