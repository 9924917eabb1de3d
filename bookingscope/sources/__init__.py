"""Sources and sinks: log lines, log layouts, tables, text output."""
