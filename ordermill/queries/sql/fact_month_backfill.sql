select date_trunc('month', invoice_ts)::date as month_start,
    bool_or(side = 'incoming') as rewritten,
    count(*) filter (side = 'before') as rows_before,
    count(*) filter (side = 'after') as rows_after,
    ifnull(sum(line_amount) filter (side = 'before'), 0) as net_before,
    ifnull(sum(line_amount) filter (side = 'after'), 0) as net_after
from (
    select invoice_ts, line_amount, 'before' as side from ($silver_order_lines)
    union all select invoice_ts, line_amount, 'after' from ($bronze_and_incoming $kept_from_landed)
    union all select invoice_ts, line_amount, 'incoming' from ($incoming_alone $kept_from_landed)
)
group by all
