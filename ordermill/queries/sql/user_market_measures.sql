select user_id, calendar_year, $measures
from (select distinct user_id, country, calendar_year from market_access, ($gold_dim_date))
left join (select *, year(invoice_ts)::int as calendar_year from ($dated_lines)) using (country, calendar_year)
group by user_id, calendar_year
