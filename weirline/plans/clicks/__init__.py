"""The shop's clickstream pipelines: enrichment, warehouse loading and discount offers."""
