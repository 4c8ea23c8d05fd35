regexp_replace(regexp_replace(lower(trimmed($1)), '[\t-\r\x85\pZ/-]+', '_', 'g'), '[^\pL\pN_]', '', 'g')
