"""Table scans and writes, streaming sources, and shredding of the XML and JSON documents."""
