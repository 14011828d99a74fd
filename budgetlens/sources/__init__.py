"""Input sources: Parquet tables, CSV sheets, JDBC and parameterised SQL; output sinks."""
