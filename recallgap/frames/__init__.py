"""General-purpose DataFrame utilities that tolerate data skew and executor loss."""
