with landed as (from bronze_lines)
