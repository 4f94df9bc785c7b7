"""Readers: files, SQL databases over JDBC, table streams and a replayable
user-defined line source."""
