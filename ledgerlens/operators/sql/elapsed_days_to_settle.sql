SELECT *, CAST(floor((epoch_us(settlement_date) - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT) AS days_to_settle FROM transactions
