-- The final table.
WITH {windows}
SELECT * FROM final
