"""Writers: JSON, text and Parquet layouts with their save modes, tuple-text rendering, JDBC."""
