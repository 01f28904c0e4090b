"""sources of the feed loader."""
