"""Jobs taking (spark, data_dir, ...): read the tables a metric needs and return the result."""
