$bronze_alone $countries_from_landed
