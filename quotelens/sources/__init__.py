"""Sources and sinks: raw tables, wire formats, the request log and publishers."""
