-- The cleaned engagement of real months, with the first day of each.
-- uses: clean_engagement
SELECT *, try_cast(mes_referencia || '-01' AS DATE) AS month_start FROM clean_engagement
WHERE regexp_full_match(mes_referencia, '\d{4}-(0[1-9]|1[0-2])')
