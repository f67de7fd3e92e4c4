sum(case when line_type = 'sale' then line_amount when line_type is not null then 0 end)
