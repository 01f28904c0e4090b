"""operators of the feed loader."""
