"""Readers and writers: archives, station files, the weather API, CSV dialects and stored tables."""
