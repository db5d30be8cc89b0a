"""Raw extract readers and the warehouse table store."""
