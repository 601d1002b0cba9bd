"""Common analytical queries on retail orders, line items, customers and products."""
