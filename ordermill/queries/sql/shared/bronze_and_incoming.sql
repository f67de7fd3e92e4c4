with landed as (from bronze_lines union all from incoming_lines)
