"""Data sources: feed schemas, drop folders, and recorded deliveries."""
