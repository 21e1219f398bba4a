SELECT * FROM labelled_cards
