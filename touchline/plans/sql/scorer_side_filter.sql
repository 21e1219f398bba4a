SELECT DISTINCT * FROM scorers WHERE team IN ('home', 'visitor')
