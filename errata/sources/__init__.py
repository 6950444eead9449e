"""Table schemas, the stored-table loader and file streams, and the tab-separated stage-file format."""
