SELECT * FROM request_balances
