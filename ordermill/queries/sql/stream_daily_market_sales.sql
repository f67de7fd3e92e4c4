select invoice_date, country, count(*) as line_count,
    ifnull(sum(line_amount), 0) as net_sales,
    ifnull($gross_total, 0) as gross_sales,
    ifnull(-$cancelled_total, 0) as cancellations,
    ifnull($units_total, 0) as units_sold
from ($silver_order_lines)
group by all
