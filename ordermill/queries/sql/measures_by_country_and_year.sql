select ['country_year', 'country', 'year', 'total'][grouping(country, calendar_year) + 1] as level_name,
    country, calendar_year, $measures
from (select *, year(invoice_ts)::int as calendar_year from ($silver_order_lines))
group by cube (country, calendar_year)
