"""Table storage, progress tracking and scratch space on any file system that Spark supports."""
