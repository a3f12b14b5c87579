"""Relational helpers and the folding of change records into table state."""
