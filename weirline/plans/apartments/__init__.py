"""An apartment portal: incremental extracts, a raw zone, a star schema and listing analysis."""
