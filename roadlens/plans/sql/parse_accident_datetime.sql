SELECT Accident_Index, CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END AS accident_date,
       CASE WHEN CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END IS NOT NULL AND CASE WHEN regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(Time, 1, 2) AS INTEGER) END IS NOT NULL
            THEN CAST(CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END AS TIMESTAMP) + to_hours(CASE WHEN regexp_full_match(Time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(substr(Time, 1, 2) AS INTEGER) END) + to_minutes(CAST(substr(Time, 4, 2) AS INTEGER)) END AS accident_time
FROM accidents
