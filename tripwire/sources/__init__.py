"""Sources: landed Parquet tables, broker envelopes (batch and stream) and payload decoding."""
