sum(case when line_type = 'cancellation' then line_amount when line_type is not null then 0 end)
