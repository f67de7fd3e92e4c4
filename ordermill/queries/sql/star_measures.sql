select if(grouping(year) = 1, 'total', ifnull(year::varchar, 'undated')) as period_label, $measures
from (select *, year(invoice_ts) as year from ($silver_order_lines))
group by rollup (year)
