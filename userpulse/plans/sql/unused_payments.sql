SELECT DISTINCT payment_id, user_id, paid_at, amount
FROM payments p
WHERE (amount IS NULL OR amount >= 0)
  AND paid_at + INTERVAL 7 DAY <= (SELECT max(timestamp) FROM submits)
  AND NOT EXISTS (
    SELECT 1 FROM submits s
    WHERE s.user_id = p.user_id AND s.submit IS NOT NULL
      AND s.timestamp BETWEEN p.paid_at AND p.paid_at + INTERVAL 7 DAY
  )
