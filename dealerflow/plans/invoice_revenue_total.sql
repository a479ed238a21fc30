-- Total price over the whole stored invoice target, and its row count.
SELECT CAST(sum(INV_TOTAL_PRICE) AS DECIMAL(28,2)) AS total_price, count(*) AS rows
FROM invoice_history
