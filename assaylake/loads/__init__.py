"""Incremental loads that avoid full table rebuilds: bookmarks, merges, history and table maintenance."""
