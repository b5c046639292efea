"""Readers for landed tables, text, delimited and JSON files, whole files, JDBC and catalog tables."""
