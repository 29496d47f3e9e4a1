"""Table specs, readers, literal sources, database extraction and sinks."""
