with landed as (from incoming_lines)
