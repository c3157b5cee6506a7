"""Sources and sinks: CSV stage, typed landing, export files, inbox, stored tables."""
