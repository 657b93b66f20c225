"""Readers and writers: tables, log layouts, files, JDBC and custom sources."""
