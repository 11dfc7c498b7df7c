SELECT * FROM fact WHERE payment_type IN ('Credit card', 'No charge', 'Dispute', 'Voided trip')
