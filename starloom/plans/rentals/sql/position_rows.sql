-- Either dimension of positions without its id, which may go to any row.
SELECT latitude, longitude FROM ${stage_listings}
