"""Vehicle rental marketplace reports: revenue and duration by day, user, location and vehicle type."""
