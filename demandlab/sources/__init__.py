"""I/O for input tables, output stores, artifact directories and study files."""
