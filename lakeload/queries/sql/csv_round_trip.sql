SELECT nullif(COLUMNS('(.*)'), '') AS "\1" FROM extended_transactions
