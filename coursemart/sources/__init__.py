"""Sources and sinks: tables, delivered files, databases and web services."""
