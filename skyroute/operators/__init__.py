"""DataFrame operators: cleaning, filters, derived columns, route metrics, scoring and checks."""
