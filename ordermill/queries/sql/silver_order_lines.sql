$bronze_alone $kept_from_landed
