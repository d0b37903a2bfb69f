-- The order-line feed with its send times.
SELECT *, ts * 1000 AS sent_us FROM order_detail
