"""Sources and sinks: input tables, delivered files, stored tables and relational databases."""
