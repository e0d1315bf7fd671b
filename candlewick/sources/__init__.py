"""Sources and sinks: landed exchange responses, the bronze and silver tables, JDBC."""
