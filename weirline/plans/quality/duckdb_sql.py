"""DuckDB SQL equivalents of the data quality checks."""

from weirline.plans.quality.tables import KEYLESS_TABLES

DUPLICATE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows
    FROM (SELECT count(*) AS total_rows FROM {name}),
           (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {name}))
    """ for name in KEYLESS_TABLES)

CONSTRAINT_VIOLATIONS = """
SELECT 'apartments_pk' AS check_name, count(*) AS violating_rows, count(DISTINCT id) AS violating_keys
FROM (FROM apartments QUALIFY count(id) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 'attributes_pk', count(*), count(DISTINCT id)
FROM (FROM apartment_attributes QUALIFY count(id) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 'viewings_pk', count(*), count(DISTINCT (user_id, apartment_id, viewed_at))
FROM (FROM apartment_viewings WHERE user_id IS NOT NULL AND apartment_id IS NOT NULL AND viewed_at IS NOT NULL
      QUALIFY count(*) OVER (PARTITION BY user_id, apartment_id, viewed_at) > 1)
UNION ALL SELECT 'viewings_user_not_null', count(*), NULL FROM apartment_viewings WHERE user_id IS NULL
UNION ALL SELECT 'viewings_apartment_not_null', count(*), NULL FROM apartment_viewings WHERE apartment_id IS NULL
UNION ALL SELECT 'attributes_fk', count(*), count(DISTINCT id)
FROM apartment_attributes WHERE id NOT IN (SELECT id FROM apartments)
UNION ALL SELECT 'viewings_fk', count(*), count(DISTINCT apartment_id)
FROM apartment_viewings WHERE apartment_id IS NOT NULL AND apartment_id NOT IN (SELECT id FROM apartments)
"""
