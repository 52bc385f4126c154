"""Data sources and sinks: input tables, catalog tables and stores."""
