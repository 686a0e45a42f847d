-- Observed open hours.
WITH {windows}
SELECT * FROM anchor
