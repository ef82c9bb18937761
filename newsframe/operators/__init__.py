"""DataFrame operators: cleaning, aggregations, rankings, text features, keyed merges, lookups."""
