-- The budgeted counters of paired sides, one per row.
SELECT * FROM paired_sides
UNPIVOT (cards FOR bonus IN (valise, ubereats, suarez, zahia, miroir, chapron, tonton, decat))
