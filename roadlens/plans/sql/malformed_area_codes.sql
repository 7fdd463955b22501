SELECT Accident_Index, CAST(length(LSOA_of_Accident_Location) AS INTEGER) AS value_length,
       substr(LSOA_of_Accident_Location, 1, 20) AS value_head
FROM accidents
WHERE LSOA_of_Accident_Location IS NOT NULL AND NOT regexp_full_match(LSOA_of_Accident_Location, '[A-Za-z0-9]{9}')
