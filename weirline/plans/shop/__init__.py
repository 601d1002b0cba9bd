"""CSV ingestion pipelines for an online shop: validation, daily KPIs and keyed lake tables."""
