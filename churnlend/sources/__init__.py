"""Reading the bank's tables and writing snapshots, logs and quarantines."""
