SELECT Accident_Index, Casualty_Reference, Casualty_Severity,
       CAST(CASE WHEN Casualty_Severity = 3 THEN 0 WHEN Casualty_Severity IS NOT NULL THEN 1 END AS INTEGER) AS label
FROM casualties
