"""Data sources and sinks: landing folder, store, archive and database."""
