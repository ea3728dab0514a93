-- Texts are cut into whole numbers and what lies between, and each piece is tested alone.
WITH cut AS (
    SELECT id_transacao, column_name,
           [{'piece': piece, 'digits': regexp_replace(piece, '\D', '', 'g'),
             'is_hit': regexp_full_match(piece, '\d{3}\.\d{3}\.\d{3}-\d\d|\d{11}')}
            FOR piece IN regexp_extract_all(
                regexp_replace(written, '(\d+)', '\1' || chr(1), 'g'),
                '\d{3}\x01\.\d{3}\x01\.\d{3}\x01-\d\d\x01|\d+\x01|\D+'
            ).list_transform(lambda marked: regexp_replace(marked, '(\d)\x01', '\1', 'g'))
           ] AS pieces
    FROM (UNPIVOT fato_vendas ON curso, cidade, bairro INTO NAME column_name VALUE written)
)
SELECT id_transacao, column_name, len([1 FOR p IN pieces IF p.is_hit])::INT AS hits,
       array_to_string([if(p.is_hit, '***.' || p.digits[4:6] || '.' || p.digits[7:9] || '-**',
                           p.piece)
                        FOR p IN pieces], '') AS redacted
FROM cut WHERE hits > 0
