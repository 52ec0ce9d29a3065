"""Readers and writers: files, JDBC databases, object stores and the session catalog."""
