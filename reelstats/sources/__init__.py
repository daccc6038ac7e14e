"""Reading tables, raw CSV lines and CSV files; writing results; the shared output folder."""
