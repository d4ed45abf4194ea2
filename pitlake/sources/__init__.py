"""Read and write data lake layers on any Hadoop-compatible file system."""
