SELECT house_id, street.marker AS street_type, street.value AS street_name,
       [piece.value FOR piece IN pieces IF piece.marker = 'д'][1] AS house_number,
       [piece.value FOR piece IN pieces IF piece.marker = 'к'][1] AS block
FROM (
    SELECT house_id,
           [{'marker': lower(trim(split_part(piece, '.', 1), ' ')),
             'value': nullif(trim(substr(piece, strpos(piece, '.') + 1), ' '), '')}
            FOR piece IN string_split(address, ',') IF contains(piece, '.')] AS pieces,
           [piece FOR piece IN pieces IF piece.marker IN ('ул', 'пер', 'пр-кт', 'мкр', 'наб', 'б-р')][1] AS street
    FROM houses
)
