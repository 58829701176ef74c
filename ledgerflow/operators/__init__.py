"""DataFrame operators: contract checks, bronze, silver, dimensions, facts, reports, profile, checks."""
