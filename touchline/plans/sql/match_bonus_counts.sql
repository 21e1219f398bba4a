SELECT * FROM board_cards
