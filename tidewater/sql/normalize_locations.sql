-- Normalised details text.
WITH {rows}
SELECT row_id, lower(replace(replace(coalesce(location_details, ''), ' ', ''), chr(160), '')) AS location_norm FROM lines
