"""Sources and sinks: typed input tables, raw CSV files, stored tables and exported files."""
