"""Readers and writers: stored tables, landed text files, result files."""
