"""DataFrame operators: relational helpers, reshaping, merges, writers, checks."""
