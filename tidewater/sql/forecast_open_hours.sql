-- Forecast open hours.
WITH {windows}
SELECT * FROM weather
