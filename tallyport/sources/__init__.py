"""Readers and writers for text files, landing folders, stored tables and the catalog."""
