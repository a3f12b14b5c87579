"""Column expressions used by the marts, checks and cleaning jobs."""
