-- uses: engagement_observations
SELECT * EXCLUDE (received_at) FROM engagement_observations
WHERE cpf_padronizado IS NOT NULL AND mes_referencia IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY cpf_padronizado, mes_referencia)
