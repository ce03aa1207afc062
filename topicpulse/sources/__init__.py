"""Sources and sinks: table scans, message decoding and document dumps."""
