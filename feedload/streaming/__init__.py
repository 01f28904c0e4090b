"""streaming of the feed loader."""
