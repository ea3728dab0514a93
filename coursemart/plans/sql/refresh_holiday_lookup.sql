-- uses: resolve_holiday_years
SELECT ano, coalesce(array_to_string(list_sort(list_distinct(datas)), ','), '') AS datas,
       false AS is_new
FROM holiday_cache
UNION ALL
SELECT ano, datas, true FROM resolve_holiday_years WHERE outcome = 'found'
