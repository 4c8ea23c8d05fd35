coalesce((coalesce($1, 0) - min(coalesce($1, 0)) OVER $2)
    / nullif(max(coalesce($1, 0)) OVER $2 - min(coalesce($1, 0)) OVER $2, 0), 0)
