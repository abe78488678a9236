"""Reading and writing at the edges: raw files, snapshots, documents, lookups."""
