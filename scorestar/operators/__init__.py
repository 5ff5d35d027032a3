"""DataFrame-to-DataFrame operators: staging, star schema, reports, checks."""
