"""Source tables and the load jobs that clean them."""
