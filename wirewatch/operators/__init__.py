"""DataFrame operators: ordering, dedup, keyword matching, models, graphs."""
