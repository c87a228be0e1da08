-- The twice-filled price table without its id, which may go to any row of an insert.
SELECT 1 AS insert_no, * FROM ${price_rows}
UNION ALL BY NAME
SELECT 2 AS insert_no, cleaning_fee, price FROM ${staged_export}
