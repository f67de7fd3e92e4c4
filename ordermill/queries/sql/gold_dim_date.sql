select
    (year(d) * 10000 + month(d) * 100 + day(d))::int as date_key,
    d::date as date_day,
    year(d)::int as calendar_year,
    quarter(d)::int as calendar_quarter,
    month(d)::int as month_number,
    monthname(d) as month_name,
    monthname(d)[:3] as month_short,
    make_date(year(d), month(d), 1) as month_start,
    date_key // 100 as year_month_key,
    weekofyear(d)::int as iso_week,
    (isodow(d) % 7)::int as day_of_week,
    dayname(d) as day_name,
    isodow(d) > 5 as is_weekend,
    year(d - interval 3 month)::int as fiscal_year,
    month(d - interval 3 month)::int as fiscal_month_number
from (
    select unnest(range(
        make_date(min(year(invoice_ts)), 1, 1), make_date(max(year(invoice_ts)) + 1, 1, 1), interval 1 day
    )) as d
    from ($silver_order_lines)
)
