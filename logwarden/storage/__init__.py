"""Storage for results and intermediate data, as plain Parquet directories on the cluster's file system."""
