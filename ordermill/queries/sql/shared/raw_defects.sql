count(*) filter (invoice like 'C%') as cancellations,
count(*) filter (quantity < 0) as negative_quantity,
count(*) filter (price <= 0) as zero_or_neg_price,
count(*) - count(customer_id) as missing_customer,
count(*) - count(description) as missing_description
