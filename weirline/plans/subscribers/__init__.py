"""Telecom subscriber data: cleaning, exploratory analysis, feature engineering and predictive models."""
