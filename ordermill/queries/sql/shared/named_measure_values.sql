select * exclude (figure), figure.key as measure_name, figure.value as measure_value
from (
    select * exclude ($measure_names), unnest(map_entries(map {
        'net_sales': net_sales::double, 'gross_sales': gross_sales, 'cancellations': cancellations,
        'cancellation_rate': cancellation_rate, 'units_sold': units_sold, 'orders': orders,
        'avg_order_value': avg_order_value, 'customers': customers, 'guest_revenue_share': guest_revenue_share,
        'sales_per_customer': sales_per_customer, 'products_sold': products_sold
    })) as figure
    from evaluated
)
