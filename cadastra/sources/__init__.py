"""Sources and sinks: registry tables, CSV extracts, JDBC scans and exports."""
