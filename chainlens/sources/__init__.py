"""Input tables: declared schemas, raw dump loading, reference lists and profiles."""
