with kept as materialized ($silver_order_lines),
rejected as materialized ($silver_rejected_lines),
counted (table_name, check_name, column_name, failures) as (
    select 'silver_order_lines', 'not_null', name, value from (
        unpivot (
            select count(*) - count(columns([
                'order_line_key', 'invoice_no', 'stock_code', 'quantity', 'unit_price', 'invoice_date',
                'customer_key', 'country'
            ]))
            from kept
        ) on columns(*)
    )
    union all
    select 'silver_order_lines', 'unique', 'order_line_key', count(*) from ($line_key_collisions)
    union all
    select 'silver_order_lines', 'accepted_values', 'line_type', count(distinct line_type)
    from kept where line_type not in ('sale', 'cancellation', 'adjustment')
    union all
    select 'silver_order_lines', 'reconciliation', '*',
        (count(*) <> (select count(*) from kept) + (select count(*) from rejected))::bigint
    from bronze_lines
    union all
    select 'silver_rejected_lines', 'not_null', 'reject_reason', count(*) - count(reject_reason) from rejected
    union all
    select 'silver_rejected_lines', 'accepted_values', 'reject_reason', count(distinct reject_reason)
    from rejected where reject_reason not in ('exact_duplicate', 'non_product_stock_code')
)
select *, failures = 0 as passed from counted
