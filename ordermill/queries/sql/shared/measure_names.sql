net_sales, gross_sales, cancellations, cancellation_rate, units_sold, orders, avg_order_value, customers,
guest_revenue_share, sales_per_customer, products_sold
