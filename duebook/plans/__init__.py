"""Query execution strategies that keep partitions balanced under key skew."""
