"""Domain jobs: each builds one output table as a lazy Spark plan."""
