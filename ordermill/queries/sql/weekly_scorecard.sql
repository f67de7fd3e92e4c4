with lines as materialized ($dated_lines),
weeks as (
    select date_trunc('week', invoice_date)::date as week_start, $measures,
        sum(line_amount) filter (is_guest) as guest_sales
    from lines
    group by week_start
),
to_date as (
    select week_start, sum(line_amount) as ytd_sales
    from weeks join lines on year(invoice_date) = year(week_start + 6) and invoice_date <= week_start + 6
    group by week_start
),
fractions as (
    select week_start, orders, unnest([
        {figure: 'net', top: net_sales, bottom: 1::decimal(38, 4)},
        {figure: 'ytd', top: ytd_sales, bottom: 1},
        {figure: 'order', top: net_sales * 100, bottom: orders},
        {figure: 'cancelled', top: cancellations * 1000, bottom: gross_sales},
        {figure: 'guest', top: guest_sales * 1000, bottom: net_sales}
    ], recursive := true)
    from weeks left join to_date using (week_start)
),
rounded as (
    select *,
        ((abs(top) * 20000)::hugeint + (abs(bottom) * 10000)::hugeint) // nullif((abs(bottom) * 20000)::hugeint, 0)
            as steps,
        if(steps > 0 and sign(top) <> sign(bottom), '-', '') as minus
    from fractions
),
texts as (
    select *, case
        when figure = 'order' then minus || format('£{:,}.{:02d}', steps::bigint // 100, steps::bigint % 100)
        when figure in ('cancelled', 'guest') then minus || format('{}.{}%', steps // 10, steps % 10)
        when minus = '-' then format('(£{:,})', steps::bigint)
        else format('£{:,}', steps::bigint)
    end as text
    from rounded
)
select week_start, weekofyear(week_start)::int as iso_week,
    max(text) filter (figure = 'net') as net_sales_text,
    max(text) filter (figure = 'ytd') as ytd_net_sales_text,
    format('{:,}', max(orders)) as orders_text,
    max(text) filter (figure = 'order') as avg_order_value_text,
    max(text) filter (figure = 'cancelled') as cancellation_rate_text,
    max(text) filter (figure = 'guest') as guest_share_text
from texts
group by week_start
