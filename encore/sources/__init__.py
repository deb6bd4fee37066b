"""Readers and writers: landing tables, bronze extracts, snapshot tables, JDBC."""
