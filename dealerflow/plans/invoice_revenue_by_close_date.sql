-- Total price per stored close date, every stored row counted as is.
SELECT INV_CLOSE_DATE, CAST(sum(INV_TOTAL_PRICE) AS DECIMAL(28,2)) AS total_price
FROM invoice_history
GROUP BY INV_CLOSE_DATE
