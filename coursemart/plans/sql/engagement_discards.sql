-- uses: engagement_observations, clean_engagement
SELECT observed.seq,
       CASE WHEN cpf_padronizado IS NULL THEN 'bad_tax_id'
            WHEN mes_referencia IS NULL THEN 'no_month' ELSE 'superseded' END AS reason,
       kept.seq AS kept_seq
FROM engagement_observations AS observed
LEFT JOIN clean_engagement AS kept USING (cpf_padronizado, mes_referencia)
WHERE observed.seq NOT IN (SELECT seq FROM clean_engagement)
