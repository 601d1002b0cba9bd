"""DuckDB SQL reference implementations of the listing reports."""

CLEAN_LISTING_TEXT = """
WITH tidied AS (
    SELECT *, upper(left(trim(cityname, ' '), 1)) || lower(substr(trim(cityname, ' '), 2)) AS city,
           regexp_replace(price_display, '[$, ]', '', 'g') AS digits
    FROM apartment_attributes
)
SELECT id, city, concat_ws(', ', address, city, state) AS full_address,
       string_split(category, '/')[-1] AS category_leaf,
       starts_with(category, 'rental/') AS is_rental,
       CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN try_cast(digits AS BIGINT) END AS price_amount,
       length(body)::INT AS body_length, left(body, 40) AS body_start,
       ((length(body) - length(replace(body, 'garden', ''))) // 6)::INT AS garden_mentions
FROM tidied
"""

AMENITY_LISTS = """
WITH listed AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(coalesce(amenities, ''), ',') IF trim(piece,
        ' ') != ''] AS pieces
    FROM apartment_attributes
)
SELECT id, len(pieces)::INT AS amenity_count, coalesce(array_to_string(pieces[1:3], '|'), '') AS first_three,
       coalesce(list_position(pieces, 'Pool'), 0)::INT AS pool_position,
       len([piece FOR piece IN pieces IF piece = 'Parking'])::INT AS parking_count,
       coalesce(array_to_string(list_sort(list_distinct(pieces)), '|'), '') AS distinct_sorted,
       coalesce(array_to_string(if(has_photo = 'Yes', ['Photo'], []) || pieces || if(fee = 0, ['No Fee'], []), '|'), '')
           AS extended_list
FROM listed
"""

LISTING_SIZES = """
WITH averaged AS (
    SELECT *, CASE WHEN category IS NOT NULL THEN avg(square_feet) OVER (PARTITION BY category) END AS usual
    FROM apartment_attributes
)
SELECT id, category, coalesce(a.square_feet, usual) AS square_feet, a.square_feet IS NULL
       AND usual IS NOT NULL AS was_filled
FROM averaged a
"""

LISTING_AUDIENCES = """
SELECT apartment_id, count(*) AS viewing_count, count(DISTINCT user_id) AS viewer_count,
       count(DISTINCT user_id) FILTER (is_wishlisted = 'Y') / nullif(count(DISTINCT user_id), 0) AS wishlist_rate,
       max(viewed_at) AS last_viewed_at
FROM apartment_viewings WHERE apartment_id IS NOT NULL GROUP BY ALL
"""
