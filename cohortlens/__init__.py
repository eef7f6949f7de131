"""Customer lifecycle analytics on Spark: lifecycle metrics, demand report, customer features and partner tiers."""
