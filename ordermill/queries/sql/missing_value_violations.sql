select order_line_key, customer_key, gap.key as column_name, invoice_no, stock_code, line_amount, source_sheet
from (
    select *, unnest(map_entries(map {
        'order_line_key': order_line_key is null, 'invoice_no': invoice_no is null, 'stock_code': stock_code is null,
        'quantity': quantity is null, 'unit_price': unit_price is null, 'invoice_date': invoice_date is null,
        'customer_key': customer_key is null, 'country': country is null
    })) as gap
    from ($silver_order_lines)
)
where gap.value
