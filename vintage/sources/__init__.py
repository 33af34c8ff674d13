"""Table readers and the replayed API response source."""
