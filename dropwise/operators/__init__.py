"""Generic, feed-independent DataFrame transformations."""
