($1 BETWEEN -81.5 AND -68.5 AND $2 BETWEEN -18.5 AND 0)
