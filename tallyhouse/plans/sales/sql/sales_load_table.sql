-- with: dated_sales
SELECT delivery_id, line_no, sale_date, shop, category, amount FROM dated_sales
