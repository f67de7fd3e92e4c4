select *,
    invoice_no like 'C%' as is_cancellation,
    case when invoice_no like 'C%' then 'cancellation' when quantity < 0 then 'adjustment' else 'sale' end as line_type,
    regexp_matches(stock_code, '^[0-9]{5}') is not true as is_non_product,
    (quantity * unit_price::decimal(19, 4))::decimal(29, 4) as line_amount
from (select $staged_columns from landed)
