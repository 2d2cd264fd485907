"""The inverted index: settings, postings construction and storage."""
