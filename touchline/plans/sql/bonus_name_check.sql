SELECT * EXCLUDE (known) FROM labelled_cards WHERE NOT known
