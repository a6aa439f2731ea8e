"""Sources and sinks: source-table folders, landing extracts and warehouse storage."""
