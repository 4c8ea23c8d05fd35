[repeat('0', 6 - length(bare)) || nullif(bare, '')
 FOR bare IN [trimmed(whole) FOR whole IN [regexp_replace($1, '\.0$', '')]]][1]
