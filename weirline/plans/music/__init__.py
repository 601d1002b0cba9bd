"""A music service: listening KPIs, track reports, live song metrics and catalogue analysis."""
