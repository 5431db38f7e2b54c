-- Every sales row with the UTF-8 byte length of its values joined by commas.
SELECT *, strlen(concat_ws(',', coalesce("timestamp", 'null'), coalesce(transactionId, 'null'),
  coalesce(customerId, 'null'), coalesce(itemId, 'null'), coalesce(amountPaid, 'null')))::BIGINT AS RecordSize
FROM purchases
