"""Sources and sinks: the paginated feed, folders of CSV files and stored tables."""
