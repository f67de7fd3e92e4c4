select
    md5(array_to_string(
        [
            coalesce(field, '_null_')
            for field in [invoice_no, stock_code, invoice_ts::varchar, quantity::varchar, unit_price::varchar]
        ],
        '-'
    )) as order_line_key,
    invoice_no, stock_code, description, quantity, unit_price, line_amount, invoice_ts,
    invoice_ts::date as invoice_date,
    customer_id,
    ifnull(customer_id::varchar, 'UNKNOWN') as customer_key,
    customer_id is null as is_guest,
    country, line_type, is_cancellation,
    copies > 1 as was_duplicated,
    source_sheet, loaded_at
from ($ranked_from_landed)
where copy_number = 1 and not is_non_product
