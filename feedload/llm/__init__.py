"""Preparing text corpora for language-model training: filters, joins, scans, tokens and shards."""
