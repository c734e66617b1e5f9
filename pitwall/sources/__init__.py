"""Declared schemas, raw-table reads, the ingestion manifest, landing and stores."""
