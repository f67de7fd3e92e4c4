$bronze_alone $staged_from_landed
