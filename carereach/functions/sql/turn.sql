(($1.x2 - $1.x1) * ($3 - $1.y1) - ($1.y2 - $1.y1) * ($2 - $1.x1))
