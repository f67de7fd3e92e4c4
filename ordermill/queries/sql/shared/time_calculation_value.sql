case time_calc
    when 'yoy_variance'
        then max(measure_value) filter (span = 'current') - max(measure_value) filter (span = 'prior_year')
    when 'yoy_variance_pct'
        then (coalesce(max(measure_value) filter (span = 'current'), 0)
                - max(measure_value) filter (span = 'prior_year'))
            / nullif(max(measure_value) filter (span = 'prior_year'), 0)
    else max(measure_value) filter (span = time_calc)
end
