"""Fantasy-football league analytics on Spark: builds a match history and reports from saved pages."""
