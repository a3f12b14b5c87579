"""Reading landed tables, JDBC sources, snapshot refresh, inserts and versioned stores."""
