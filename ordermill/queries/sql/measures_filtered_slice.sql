select cohort_month, fiscal_year, $measures
from ($silver_order_lines)
join (select customer_key, cohort_month from ($gold_dim_customer) where not is_guest) using (customer_key)
join (select date_day, fiscal_year from ($gold_dim_date) where not is_weekend) on date_day = invoice_date
where country in (select country from ($gold_dim_country) where not is_domestic and not is_unallocated)
    and stock_code in (select stock_code from ($gold_dim_product) where not is_description_missing)
group by cohort_month, fiscal_year
