sum(line_amount) as net_sales,
$gross_total as gross_sales,
-$cancelled_total as cancellations,
cancellations::double / nullif(gross_sales, 0)::double as cancellation_rate,
$units_total as units_sold,
nullif(count(distinct invoice_no), 0) as orders,
net_sales::double / orders as avg_order_value,
nullif(count(distinct customer_id), 0) as customers,
(sum(line_amount) filter (customer_id is null))::double / nullif(net_sales, 0)::double as guest_revenue_share,
(sum(line_amount) filter (customer_id is not null))::double / customers as sales_per_customer,
nullif(count(distinct stock_code), 0) as products_sold
