"""DataFrame-in, DataFrame-out operators: dedup, ranking, joins, nearest site."""
