"""Jobs bound to a data folder, and the combined reports."""
