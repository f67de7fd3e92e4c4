invoice as invoice_no,
stock_code,
nullif(regexp_replace(description, '^\p{Zs}+|\p{Zs}+$$', '', 'g'), '') as description,
case when not isnan(quantity) then round_even(quantity, 0) end::int as quantity,
invoice_time as invoice_ts,
case when not isnan(price) then price end::varchar::decimal(18, 4) as unit_price,
customer_id,
nullif(regexp_replace(country, '^\p{Zs}+|\p{Zs}+$$', '', 'g'), '') as country,
source_sheet,
make_timestamp(epoch_us(loaded_at)) as loaded_at,
source_sha256
