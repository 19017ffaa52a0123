-- The sales fact with copies of a line stored once.
{star_tables}
SELECT DISTINCT ON (order_id, order_item_id) * FROM fact_sales
