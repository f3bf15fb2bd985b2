"""Raw feed readers and table storage for job outputs."""
