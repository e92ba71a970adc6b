"""Spark jobs that turn legislative data into reports on climate bills and their sponsors."""
