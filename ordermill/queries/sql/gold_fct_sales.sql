select order_line_key,
    (year(invoice_ts) * 10000 + month(invoice_ts) * 100 + day(invoice_ts))::int as date_key,
    md5(customer_key) as customer_key_sk,
    md5(stock_code) as product_key,
    md5(ifnull(country, '_null_')) as country_key,
    invoice_no, line_type, is_cancellation, is_guest, quantity, unit_price, line_amount,
    if(line_type = 'sale', line_amount, 0) as gross_sales_amount,
    if(line_type = 'cancellation', line_amount, 0) as cancellation_amount,
    if(line_type = 'sale', quantity, 0) as units_sold,
    invoice_ts, invoice_date
from ($silver_order_lines)
