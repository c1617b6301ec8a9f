"""DataFrame operators of the warehouse: cleansing, dimensions, merges, checks."""
