"""I/O for reading extracts and writing staging tables and published runs to shared storage."""
