-- Unmatched anchorage texts.
WITH {rows}
SELECT DISTINCT location_details AS unmatched_location FROM rows WHERE is_anchorage = 1 AND port_matched IS NULL AND location_details IS NOT NULL AND starts_with(lower(location_details), 'at ')
