"""Scans and sinks: tables, text lines, delimited and LIBSVM loaders, writers."""
