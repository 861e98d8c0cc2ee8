"""Reading and writing tables: stored snapshots, uploads, and job outputs."""
