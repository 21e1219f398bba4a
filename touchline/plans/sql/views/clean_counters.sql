-- The budgeted counters of clean sides, one per row.
SELECT * FROM clean_sides UNPIVOT (cards FOR bonus IN (valise, ubereats, suarez, zahia, miroir, chapron, tonton, decat))
