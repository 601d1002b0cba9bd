"""Flight operations: bulk loads, daily extracts, lake tables and punctuality reports."""
