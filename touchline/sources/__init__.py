"""I/O layer: table schemas, history tables, rules files and page folders."""
