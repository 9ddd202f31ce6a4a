"""Readers and writers: landing tables, staging datasets, the serving store and JDBC."""
