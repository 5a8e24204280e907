"""Storage for results and intermediate tables on any Hadoop-compatible file system."""
