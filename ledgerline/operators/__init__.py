"""Building blocks Spark has no single call for: subqueries with SQL's NULL
rules, table changes, writes through views, change propagation, ordered
look-backs, full-text search, layouts and profiles."""
