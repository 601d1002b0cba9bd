"""Readers and writers for folders, CSV files, stored tables, databases and bookmarks."""
