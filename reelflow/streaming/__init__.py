"""Change capture into the change log and streaming consumers of the log."""
