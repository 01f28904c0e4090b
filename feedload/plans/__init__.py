"""plans of the feed loader."""
