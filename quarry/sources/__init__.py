"""Readers and writers: names-file layouts, delimited text, JSON, vectors in
text form, catalog tables, JDBC, and generated tables."""
