SELECT * FROM page_cards
