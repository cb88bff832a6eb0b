"""Sources and sinks: raw extracts, the table warehouse and file snapshots."""
