"""functions of the feed loader."""
