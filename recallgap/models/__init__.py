"""Models trained on complaint data with Spark ML."""
