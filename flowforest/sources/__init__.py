"""Reading and writing flow collections, prediction collections, CSV exports and capture files."""
