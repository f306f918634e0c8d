"""Data lake jobs: full builds, file ingestion, stock and shipment pipelines, and merges."""
