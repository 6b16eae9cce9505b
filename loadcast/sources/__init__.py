"""Sources and sinks: the load tables, raw CSV export lines, CSV folders."""
